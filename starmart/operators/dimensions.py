"""Build the date dimension and dimensions with surrogate keys in order of first appearance."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, date_add, datediff, explode, lit, sequence

from starmart.functions import dates
from starmart.operators.joins import lookup
from starmart.operators.ordering import keep_first, with_row_number
from starmart.operators.reshape import rename_columns, select_columns


@dataclass(frozen=True)
class Dimension:
    """Defines how to extract a dimension table from denormalized rows.

    `keys` maps the source's natural key columns to their names in the dimension.
    """

    id_column: str
    keys: Mapping[str, str]
    attributes: Sequence[str] = ()

    def keys_only(self) -> "Dimension":
        """Return a copy with the same keys but no attributes, which is all a fact table needs."""
        return replace(self, attributes=())

    def first_rows(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the key, attributes and position of each member's first row, keeping null keys."""
        projected_df = select_columns(df, [*self.keys, *self.attributes, *order_by])
        if not self.attributes:
            # A plain min() uses hash aggregation, so only the aggregated members need sorting.
            *leading_columns, last_column = order_by
            projected_df = projected_df.groupBy(*self.keys, *leading_columns).agg(
                F.min(last_column).alias(last_column)
            )
        return rename_columns(
            keep_first(projected_df, list(self.keys), order_by), self.keys
        )

    def build(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Build the dimension with consecutive surrogate keys from 1, in first-seen order."""
        dim_df = with_row_number(
            self.first_rows(df, order_by), order_by, self.id_column, start=1
        )
        return select_columns(
            dim_df, [self.id_column, *self.keys.values(), *self.attributes]
        )

    def lowest_ids(self, dim_df: DataFrame) -> DataFrame:
        """Deduplicate natural keys, returning the lowest surrogate key for each."""
        return dim_df.groupBy(*self.keys.values()).agg(
            F.min(self.id_column).alias(self.id_column)
        )

    def attach_id(self, df: DataFrame, dim_df: DataFrame) -> DataFrame:
        """Add each row's surrogate key, or null. Natural keys in `dim_df` must be unique."""
        ids_df = dim_df.select(self.id_column, *self.keys.values())
        return lookup(df, ids_df, self.keys, match_nulls=True)


def get_year_range(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the `first_year` and `last_year` of a date or timestamp column."""
    return df.agg(*year_range_aggregates(column))


def year_range_aggregates(column: str) -> list[Column]:
    """Return the two aggregate expressions used by `get_year_range`."""
    return [
        F.year(F.min(column)).alias("first_year"),
        F.year(F.max(column)).alias("last_year"),
    ]


def generate_dates(year_range_df: DataFrame) -> DataFrame:
    """Generate every `full_date` in a `get_year_range` result, or no rows if the range is null."""
    years_df = year_range_df.select(
        explode(sequence("first_year", "last_year")).alias("year")
    )
    year_start = dates.year_start("year")
    offsets = sequence(lit(0), datediff(dates.year_end("year"), year_start))
    days_df = years_df.select("year", explode(offsets).alias("offset"))
    return days_df.select(date_add(year_start, "offset").alias("full_date"))


def build_calendar(df: DataFrame, column: str) -> DataFrame:
    """Build a calendar for the full years a column spans, including days and years with no data."""
    return generate_dates(get_year_range(df, column)).withColumns(
        dates.calendar_attributes("full_date")
    )


def build_calendar_between(
    spark: SparkSession, first_year: int | None, last_year: int | None
) -> DataFrame:
    """Run `build_calendar` for a known year range, avoiding a scan of the source data."""
    year_starts = [dates.year_start(lit(year)) for year in (first_year, last_year)]
    bounds_df = spark.range(1, numPartitions=1).select(
        explode(array(*year_starts)).alias("day")
    )
    return build_calendar(bounds_df, "day")
