"""Approximate profiling in a single scan, with fixed memory per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
)

from starmart.functions.columns import ColumnOrName, quoted
from starmart.functions.numbers import total
from starmart.operators.joins import lookup
from starmart.operators.quantiles import rank_values
from starmart.operators.reshape import (
    unpivot_columns,
    nan_to_null,
    with_placeholder_rows,
)
from starmart.scratch import checkpoint

# 2^14 HyperLogLog registers: at most 16 kB, with a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch of this size has a count error below 0.1% of the row count.
_TRACKED_ITEMS = 3000
# A quantile summary with this accuracy has a relative rank error of at most 0.1%.
_RANK_ACCURACY = 1000
# Merge sketches in two stages so that no task receives one from every input partition.
_MERGE_GROUPS = 256
# Decimals with up to 15 significant digits map to distinct doubles.
_DOUBLE_DIGITS = 15


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate integers or strings into a HyperLogLog sketch that `hll_union_agg` can merge."""
    return hll_sketch_agg(value, _REGISTER_BITS)


def distinct_estimate(sketches: ColumnOrName) -> Column:
    """Merge HyperLogLog sketches and estimate their combined distinct count."""
    merged = hll_union_agg(sketches)
    # An unmerged sketch's estimate depends on update order. After a union, the estimate is
    # computed from the registers, so it depends only on the set of values.
    return hll_sketch_estimate(hll_union(merged, merged))


def profile_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    hashes = nan_to_null(df).selectExpr(
        *[
            f"nvl2({name}, xxhash64({name}), NULL) AS {name}"
            for name in map(quoted, columns)
        ]
    )
    sketches = _build_partial_sketches(
        unpivot_columns(hashes, columns, "bigint"), distinct_sketch("value")
    )
    return (
        with_placeholder_rows(sketches, "column_name", columns)
        .groupBy("column_name")
        .agg(
            total("rows").alias("present_values"),
            distinct_estimate("sketch").alias("distinct_estimate"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Estimate counts for values that make up at least `min_support` of a column's non-null rows.

    The result may also include values with a relative frequency above half of `min_support`.
    """
    if not 0.004 <= min_support <= 1:
        raise ValueError(
            "the share must be from 0.004 to 1; count rarer values exactly"
        )
    sketch = expr(f"approx_top_k_accumulate(value, {_TRACKED_ITEMS})")
    merged = (
        _build_partial_sketches(unpivot_columns(df, columns, "string"), sketch)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            expr(f"approx_top_k_combine(sketch, {_TRACKED_ITEMS})").alias("sketch"),
        )
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_support)})"))
    return (
        merged.select("column_name", "rows", top_k.alias("value", "count_estimate"))
        .where(col("count_estimate") >= col("rows") * (0.75 * min_support))
        .drop("rows")
    )


def estimate_decimal_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of a decimal column, returning one row per group and `percentile`.

    `rows` is the group's non-null count, and `estimate` is an actual value from the group.
    """
    data_type = df.schema[column].dataType
    double_value = col(column).cast("double")
    summary = percentile_approx(
        double_value, [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    estimates = checkpoint(
        df.groupBy(*keys)
        .agg(count(column).alias("rows"), summary.alias("summary"))
        .select(*keys, "rows", posexplode("summary").alias("index", "rough"))
        .withColumn("percentile", get(lit(list(percentiles)), "index"))
    )
    # The summary stores doubles, so high-precision decimals can collide. These values lie in the
    # tails of their group, so their exact ranks can be computed without ranking the other rows.
    threshold = lit(10 ** (_DOUBLE_DIGITS - data_type.scale))
    extremes = df.where((col(column) >= threshold) | (col(column) <= -threshold))
    ranked = rank_values(extremes, keys, column).withColumn(
        "rough", expr("double(value)")
    )
    rank = expr("IF(value < 0, last_rank, rows - group_size + last_rank)")
    candidate = when(100 * rank >= col("percentile") * col("rows"), col("value"))
    exact = (
        lookup(ranked, estimates, [*keys, "rough"], how="inner", match_nulls=True)
        .groupBy(*keys, "percentile")
        .agg(coalesce(F.min(candidate), F.max("value")).alias("exact"))
    )
    estimate = coalesce("exact", col("rough").try_cast(data_type)).alias("estimate")
    joined = lookup(estimates, exact, [*keys, "percentile"], match_nulls=True)
    return joined.select(*keys, "percentile", "rows", estimate)


def _build_partial_sketches(long_df: DataFrame, sketch: Column) -> DataFrame:
    salted = long_df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
    return salted.groupBy("column_name", "_group").agg(
        count("*").alias("rows"), sketch.alias("sketch")
    )
