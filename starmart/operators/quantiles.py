"""Exact quantiles for groups that may be too large for a single task.

Spark's `percentile` collects a group's values in one buffer. This module instead counts each
distinct value, computes cumulative ranks across slices, and selects the value at the target rank
with a regular aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    when,
)

from starmart.functions.columns import quoted
from starmart.operators.windows import GroupSum, RunningSum, apply_window_functions

_SKETCH_ERROR = 0.001


def rank_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct non-null `value`, as input to the quantile aggregates.

    `copies` is the value's row count, `last_rank` the cumulative count and `group_size` the total.
    """
    counts = (
        df.where(isnotnull(column))
        .groupBy(*keys, col(column).alias("value"))
        .agg(count("*").alias("copies"))
    )
    return apply_window_functions(
        counts,
        keys,
        ["value"],
        last_rank=RunningSum("copies"),
        group_size=GroupSum("copies"),
    )


def compress_for_quantiles(df: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Reduce the cardinality of finite double columns, preserving quantiles at `probabilities`.

    A sketch with a guaranteed rank error gives lower and upper bounds for each quantile. Values
    outside these intervals are clamped to a bound, which preserves sort order and therefore every
    rank inside the intervals.
    """
    counts = df.agg(*[count(quoted(name)) for name in df.columns]).first()
    margin = 3 * _SKETCH_ERROR + 2 / min(filter(None, counts), default=1)
    bound_probs = [
        min(max(p + offset, 0.0), 1.0)
        for p in sorted(probabilities)
        for offset in (-margin, margin)
    ]
    estimates = df.approxQuantile(
        [*map(quoted, df.columns)], bound_probs, _SKETCH_ERROR
    )
    column_bounds = {
        name: bounds for name, bounds in zip(df.columns, estimates) if bounds
    }
    return df.withColumns(
        {
            name: _clamp_to_brackets(name, bounds)
            for name, bounds in column_bounds.items()
        }
    )


def nearest_rank_quantile(probability: float) -> Column:
    """Return the smallest value whose cumulative share of the group is at least `probability`."""
    return _value_at_rank(ceil(col("group_size") * probability))


def interpolated_quantile(probability: float) -> Column:
    """Return the quantile at `probability`, interpolating linearly between adjacent ranks."""
    rank = floor((col("group_size") - 1) * probability) + 1
    weight = (F.max("group_size") - 1) * probability % 1
    lower = _value_at_rank(rank)
    upper = _value_at_rank(rank + 1)
    return when(upper > lower, lower * (1 - weight) + upper * weight).otherwise(lower)


def _value_at_rank(rank: Column) -> Column:
    return F.min(when(col("last_rank") >= rank, col("value")))


def _clamp_to_brackets(name: str, bounds: Sequence[float]) -> Column:
    value = col(quoted(name))
    intervals = zip(bounds[::2], bounds[1::2])
    clamped = [
        when(value <= high, greatest(value, lit(low))) for low, high in intervals
    ]
    return coalesce(*clamped, when(isnotnull(value), bounds[-1]))
