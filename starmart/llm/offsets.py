"""Compute cumulative offsets per group in shuffled order, scaling to arbitrarily large groups."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    broadcast,
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.functions.columns import ColumnOrName
from starmart.scratch import stage

_SLICES_PER_TASK = 2

# A slice is skewed above _CROWDING times the expected row count, which is at least _FEWEST_ROWS.
_CROWDING, _FEWEST_ROWS = 3, 1000


def long_array(values: Sequence[int]) -> Column:
    """Build a constant bigint array with one JVM call rather than one per element."""
    return from_json(lit(str(list(values))), "array<bigint>")


def with_offsets(
    df: DataFrame,
    group_col: str,
    group_weights: Sequence[float],
    order_hash: Column,
    tiebreakers: Sequence[ColumnOrName],
    length: Column,
) -> DataFrame:
    """Add `offset`: the sum of `length` over the group's preceding rows in hash order.

    Group ids start at 0. Each group is split into slices (ranges of the 64-bit `order_hash`) in
    proportion to its weight, its share of the rows, so a hot group is spread over many tasks. Each
    slice's running sum is shifted by the totals of the preceding slices. Weights only affect
    performance. Rows sharing a hot hash are assumed to be duplicates: they are salted across slices
    and their relative order is undefined.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scale = num_partitions * _SLICES_PER_TASK / (sum(group_weights) or 1)
    slice_counts = [max(1, round(weight * scale)) for weight in group_weights]
    first_slice = long_array([0, *accumulate(slice_counts)])[col(group_col)]
    top_bits = shiftright("_order", 32) + 2**31
    slice_in_group = shiftright(top_bits * long_array(slice_counts)[col(group_col)], 32)
    hashed = df.withColumn("_order", order_hash)
    sliced = hashed.withColumn("_slice", (first_slice + slice_in_group).cast("int"))

    totals = _compute_slice_totals(sliced, group_col, length)
    max_rows, total_rows = totals.selectExpr(
        "nvl(max(rows), 0)", "nvl(sum(rows), 0)"
    ).first()
    expected_rows = max(total_rows // (num_partitions * _SLICES_PER_TASK), _FEWEST_ROWS)
    if max_rows > _CROWDING * expected_rows:
        sliced = _split_hot_hashes(sliced, expected_rows)
        totals = _compute_slice_totals(sliced, group_col, length)

    group_window = _preceding_rows(Window.partitionBy(group_col).orderBy("_slice"))
    slice_starts = totals.select(
        "_slice", F.sum("total").over(group_window).alias("_start")
    )
    slice_window = _preceding_rows(
        Window.partitionBy("_slice").orderBy("_order", *tiebreakers)
    )
    repartitioned = sliced.repartitionById(num_partitions, "_slice")
    local_offsets = repartitioned.withColumn("offset", F.sum(length).over(slice_window))
    # Safe to broadcast: one row per slice, so at most one per group plus a few per task.
    joined = local_offsets.join(broadcast(slice_starts), "_slice")
    offset = zeroifnull("_start") + zeroifnull("offset")
    return joined.select(*df.columns, offset.alias("offset"))


def _compute_slice_totals(
    sliced: DataFrame, group_col: str, length: Column
) -> DataFrame:
    aggregates = count("*").alias("rows"), F.sum(length).alias("total")
    return stage(sliced.groupBy(group_col, "_slice").agg(*aggregates))


def _split_hot_hashes(sliced: DataFrame, expected_rows: int) -> DataFrame:
    """Salt hashes with more than `expected_rows` rows across new slices and renumber later slices.

    The number of hot hashes is bounded by the number of slices of the expected size. Duplicate rows
    are indistinguishable, so each gets an id, which is materialized to keep it stable across reads.
    """
    counts = (
        sliced.groupBy("_slice", "_order").count().where(col("count") > expected_rows)
    )
    splits = [
        [slice_id, order, n // expected_rows + 1]
        for slice_id, order, n in counts.collect()
    ]
    splits_array = from_json(lit(str(splits)), "array<array<bigint>>")
    is_hot = array_contains(
        long_array([order for _, order, _ in splits]), col("_order")
    )
    hot_df = stage(
        sliced.where(is_hot).withColumn("_copy", monotonically_increasing_id())
    )
    df = hot_df.unionByName(sliced.where(~is_hot), allowMissingColumns=True)

    def shift_slice_id(slice_id: Column, split: Column) -> Column:
        key = array("_slice", "_order")
        hot_key = F.slice(split, 1, 2)
        num_salts = split[2]
        step = when(key > hot_key, num_salts).when(
            key == hot_key, pmod(xxhash64("_copy"), num_salts)
        )
        return slice_id + step.otherwise(0).cast("int")

    return df.withColumn(
        "_slice", aggregate(splits_array, col("_slice"), shift_slice_id)
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
