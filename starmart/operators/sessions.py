"""Sessionization: group each key's events into sessions separated by an inactivity gap.

Events in the same gap-sized time bucket (slot) always belong to the same session. Pre-aggregating
by slot leaves at most one row per key and slot, even for hot keys, so only those rows need to be
sorted.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod

from starmart.functions.columns import ColumnOrName
from starmart.functions.dates import duration_to_micros, to_micros


def slot(timestamp: ColumnOrName, gap: timedelta) -> Column:
    """Return the start of a timezone-naive timestamp's time bucket, in microseconds."""
    micros = to_micros(timestamp)
    return micros - pmod(micros, lit(duration_to_micros(gap)))


def sessionize(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, output_col: str
) -> DataFrame:
    """Assign each [`first_time`, `last_time`] interval a 1-based session number within its key.

    The intervals are time buckets or existing sessions, and may overlap. Inactivity of exactly
    `gap` does not end a session.
    """
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    max_prior_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col("first_time") - max_prior_end > lit(gap), lit(True))
    return (
        intervals.withColumn("_opens", is_new_session)
        .withColumn(output_col, count_if("_opens").over(window))
        .drop("_opens")
    )
