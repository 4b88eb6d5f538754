"""Skew-tolerant window functions for groups of any size.

`Window.partitionBy(card)` sends all rows for a card to one task, which is fine for most cards.
Rows with hot keys are instead range-partitioned by (group, order) into evenly sized slices. Each
slice is windowed independently, then merged with a carryover computed from per-slice partial
aggregates of its group.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from starmart.functions.columns import ColumnOrName, as_column
from starmart.operators.joins import lookup, matched, unmatched
from starmart.scratch import checkpoint, stage, stage_and_count

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class WindowFunction(ABC):
    """A window function over one value, decomposed into four steps for sliced evaluation."""

    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)

    @abstractmethod
    def within(self, rows: WindowSpec) -> Column:
        """Evaluate the function over the group's rows within one slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the slice's partial aggregate, for use by the group's other slices."""

    @abstractmethod
    def across(self, summary_col: str, window: WindowSpec) -> Column:
        """Compute a slice's carryover from the group's partial aggregates."""

    @abstractmethod
    def merge(self, slice_result: Column, carryover: Column) -> Column:
        """Return the result over the whole group; `carryover` is null for a single-slice group."""


class RunningSum(WindowFunction):
    """Cumulative sum up to and including the current row."""

    def within(self, rows):
        return F.sum(self.value).over(rows.rowsBetween(_FIRST, 0))

    def summary(self, sort_key):
        return F.sum(self.value)

    def across(self, summary_col, window):
        return F.sum(summary_col).over(window.rowsBetween(_FIRST, -1))

    def merge(self, slice_result, carryover):
        return coalesce(slice_result + carryover, slice_result, carryover)


class RowNumber(RunningSum):
    """1-based row number within the group."""

    def __init__(self):
        super().__init__(lit(1))


class GroupSum(RunningSum):
    """Sum over the whole group."""

    def within(self, rows):
        return F.sum(self.value).over(rows.rowsBetween(_FIRST, _LAST))

    def across(self, summary_col, window):
        return F.sum(summary_col).over(window.rowsBetween(_FIRST, _LAST))

    def merge(self, slice_result, carryover):
        return coalesce(carryover, slice_result)


class RunningMax(WindowFunction):
    """Cumulative maximum up to and including the current row."""

    def within(self, rows):
        return F.max(self.value).over(rows.rowsBetween(_FIRST, 0))

    def summary(self, sort_key):
        return F.max(self.value)

    def across(self, summary_col, window):
        return F.max(summary_col).over(window.rowsBetween(_FIRST, -1))

    def merge(self, slice_result, carryover):
        return greatest(slice_result, carryover)


class Lag(WindowFunction):
    """Struct of the named columns from the previous row; null for a group's first row."""

    def __init__(self, *names: str):
        super().__init__(struct(*names))

    def within(self, rows):
        return lag(self.value).over(rows)

    def summary(self, sort_key):
        return max_by(self.value, sort_key)

    def across(self, summary_col, window):
        return lag(summary_col).over(window)

    def merge(self, slice_result, carryover):
        return coalesce(slice_result, carryover)


class Lead(Lag):
    """Struct of the named columns from the next row; null for a group's last row."""

    def within(self, rows):
        return lead(self.value).over(rows)

    def summary(self, sort_key):
        return min_by(self.value, sort_key)

    def across(self, summary_col, window):
        return lead(summary_col).over(window)


@dataclass(frozen=True)
class SplitRows:
    """Materialized rows already split by `keys` into regular and hot-key rows, if any.

    Multiple windows over the same keys can reuse the split, each with its own filters and
    projections.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None

    def where(self, condition: Column) -> "SplitRows":
        """Filter rows by a condition."""
        return self._each(lambda rows: rows.where(condition))

    def select(self, *columns: ColumnOrName) -> "SplitRows":
        """Select or derive columns. The key columns must remain unchanged."""
        return self._each(lambda rows: rows.select(*columns))

    def drop(self, *names: str) -> "SplitRows":
        """Drop the named columns."""
        return self._each(lambda rows: rows.drop(*names))

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> "SplitRows":
        hot_df = None if self.hot is None else transform(self.hot)
        return SplitRows(self.keys, transform(self.ordinary), hot_df)


Rows = DataFrame | SplitRows


def apply_window_functions(
    df: Rows, keys: Sequence[str], order_by: Sequence[str], **functions: WindowFunction
) -> DataFrame:
    """Add a column per window function, partitioned by `keys` and sorted ascending by `order_by`.

    Unless `df` is already split, all its columns are staged, so prune unused columns first.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    result = regular_df.withColumns(
        {name: f.within(window) for name, f in functions.items()}
    )
    if hot_df is None:
        return result
    return result.unionByName(
        apply_sliced_window_functions(hot_df, keys, order_by, **functions)
    )


def split_hot_keys(df: Rows, keys: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular rows and hot-key rows (None if there are no hot keys).

    A key is hot if it has more rows than the average shuffle partition.
    """
    if isinstance(df, SplitRows):
        if df.keys != tuple(keys):
            raise ValueError(
                f"the rows are split by {list(df.keys)}, not by {list(keys)}"
            )
        return df.ordinary, df.hot
    staged, count = stage_and_count(df)
    return _split_by_key_frequency(staged, keys, count)


def stage_hot_key_split(df: DataFrame, keys: Sequence[str], count: int) -> SplitRows:
    """Split a materialized DataFrame of `count` rows once, for reuse across multiple windows.

    Each window scans the hot-key rows twice to slice them, so they are staged separately.
    """
    regular_df, hot_df = _split_by_key_frequency(df, keys, count)
    return SplitRows(tuple(keys), regular_df, None if hot_df is None else stage(hot_df))


def _split_by_key_frequency(
    rows: DataFrame, keys: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame | None]:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys, num_hot_keys = stage_and_count(
        key_counts.where(col("_rows") > max(count // num_partitions, 1))
    )
    if not num_hot_keys:
        return rows, None
    # Safe to broadcast: there are fewer hot keys than partitions.
    hot_keys = broadcast(hot_keys)
    return unmatched(rows, hot_keys, keys, match_nulls=True), matched(
        rows, hot_keys, keys, match_nulls=True
    )


def apply_sliced_window_functions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **functions: WindowFunction,
) -> DataFrame:
    """Like `apply_window_functions`, but for a few groups that may all be large."""
    range_partitioned = df.repartitionByRange(*keys, *order_by)
    sliced = checkpoint(range_partitioned.withColumn("_slice", spark_partition_id()))

    # One task per slice. Hash partitioning could send several slices of a large group to one task.
    repartitioned = sliced.repartitionById(
        max(sliced.rdd.getNumPartitions(), 1), "_slice"
    )
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    windowed = repartitioned.withColumns(
        {name: f.within(window) for name, f in functions.items()}
    )
    # At most two rows per slice are broadcast: only its first and last groups can span slices.
    carryover = broadcast(_compute_slice_carryover(sliced, keys, order_by, functions))
    joined = lookup(
        windowed,
        carryover,
        [*keys, "_slice"],
        match_nulls=True,
        suffixes=("", "_carried"),
    )
    merged = {
        name: f.merge(col(name), col(f"{name}_carried"))
        for name, f in functions.items()
    }
    return joined.withColumns(merged).drop(
        "_slice", *[f"{name}_carried" for name in functions]
    )


def _compute_slice_carryover(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    functions: dict[str, WindowFunction],
) -> DataFrame:
    sort_key = struct(*order_by)
    summaries = rows.groupBy(*keys, "_slice").agg(
        *[f.summary(sort_key).alias(name) for name, f in functions.items()]
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    return (
        summaries.select(
            *keys,
            "_slice",
            *[f.across(name, window).alias(name) for name, f in functions.items()],
            F.count("*").over(window.rowsBetween(_FIRST, _LAST)).alias("_slices"),
        )
        .where("_slices > 1")
        .drop("_slices")
    )
