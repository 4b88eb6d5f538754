"""Geospatial expressions for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from starmart.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_latitude(degrees: ColumnOrName) -> Column:
    """Return true if the value is in [-90, 90]."""
    return as_column(degrees).between(-90, 90)


def is_longitude(degrees: ColumnOrName) -> Column:
    """Return true if the value is in [-180, 180]."""
    return as_column(degrees).between(-180, 180)


def is_valid_coordinate(lat: ColumnOrName, long: ColumnOrName) -> Column:
    """Return true if both latitude and longitude are in range."""
    return is_latitude(lat) & is_longitude(long)


def distance_km(
    from_lat: ColumnOrName,
    from_long: ColumnOrName,
    to_lat: ColumnOrName,
    to_long: ColumnOrName,
) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""
    lat1 = radians(from_lat)
    lat2 = radians(to_lat)
    lat_term = sin((lat2 - lat1) / 2)
    long_term = sin((radians(to_long) - radians(from_long)) / 2)
    haversine = lat_term * lat_term + cos(lat1) * cos(lat2) * long_term * long_term
    # Clamp to 1: floating-point error can push the value slightly higher for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
