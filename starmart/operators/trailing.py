"""Linear-time sums over trailing time windows, with support for skewed keys.

A sliding range frame recomputes the sum for every row, which is quadratic for a hot key. This
module instead computes a trailing sum as the difference of two running sums.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, struct, when

from starmart.functions.columns import alias_columns
from starmart.functions.dates import duration_to_micros, to_micros
from starmart.operators.windows import (
    Rows,
    RunningSum,
    apply_sliced_window_functions,
    split_hot_keys,
)


class TrailingSum(NamedTuple):
    """Sum of a non-null `value` over the window (t - `span`, t], where t is the row's timestamp."""

    value: Column
    span: timedelta


def with_trailing_sums(
    df: Rows, keys: Sequence[str], time_col: str, **sums: TrailingSum
) -> DataFrame:
    """Add a column per sum, partitioned by `keys`. Each sum includes all rows tied on `time_col`.

    Hot keys, which have more rows than the average partition, use a more expensive algorithm that
    distributes them across tasks.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    result = _sum_by_range_frames(regular_df, keys, time_col, sums)
    return (
        result
        if hot_df is None
        else result.unionByName(_sum_by_delta_events(hot_df, keys, time_col, sums))
    )


def _sum_by_range_frames(
    df: DataFrame, keys: Sequence[str], time_col: str, sums: Mapping[str, TrailingSum]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_at")

    def running_sum(value: Column, offset: timedelta) -> Column:
        frame = window.rangeBetween(
            Window.unboundedPreceding, -duration_to_micros(offset)
        )
        return coalesce(F.sum(value).over(frame), lit(0))

    sum_exprs = {
        name: running_sum(value, timedelta(0)) - running_sum(value, span)
        for name, (value, span) in sums.items()
    }
    return df.withColumn("_at", to_micros(time_col)).withColumns(sum_exprs).drop("_at")


def _sum_by_delta_events(
    df: DataFrame, keys: Sequence[str], time_col: str, sums: Mapping[str, TrailingSum]
) -> DataFrame:
    """Compute trailing sums as running sums over delta events.

    Each row emits +value at its timestamp, -value one span later, and an event that reads the sums.
    """
    delays = [None, 0, *{duration_to_micros(span) for _, span in sums.values()}]
    delay = col("_delay")
    deltas = {
        f"_{name}_step": when(delay == 0, value).when(
            delay == duration_to_micros(span), -value
        )
        for name, (value, span) in sums.items()
    }
    events = df.withColumn("_delay", explode(lit(delays))).select(
        *keys,
        (to_micros(time_col) + coalesce(delay, lit(0))).alias("_at"),
        isnull(delay).alias("_reads"),
        F.hash(*df.columns).alias("_tie"),
        when(isnull(delay), struct(*df.columns)).alias("_reader"),
        *alias_columns(deltas),
    )
    running_sums = {
        name: RunningSum(delta_col) for name, delta_col in zip(sums, deltas)
    }
    windowed = apply_sliced_window_functions(
        events, keys, ["_at", "_reads", "_tie"], **running_sums
    )
    return windowed.where("_reads").select("_reader.*", *sums)
