"""Operators that depend on row order.

DataFrames are unordered, so these operators take `order_by` columns, which must break all ties
between non-identical rows. This makes the results independent of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from starmart.functions.columns import ColumnOrName, quoted
from starmart.operators.joins import lookup, matched
from starmart.scratch import checkpoint, stage


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark also applies limits of up to 1,000 before the shuffle, so a hot key contributes at most
    `limit` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).where(f"{rank_column} <= {limit}")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row. Null keys are treated as equal."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose key occurs more than once. Counting uses only the key columns."""
    counts_df = df.groupBy(*map(quoted, keys)).agg(count("*").alias("_copies"))
    return matched(df, stage(counts_df.where("_copies > 1")), keys, match_nulls=True)


def get_dropped_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows that `keep_first` drops, with the retained row in the `kept` struct."""
    duplicates_df = checkpoint(filter_duplicate_keys(df, keys))
    retained_df = keep_first(duplicates_df, keys, order_by).select(
        *keys, struct("*").alias("kept")
    )
    is_retained = struct(*order_by) == struct(*[f"kept.{name}" for name in order_by])
    return lookup(duplicates_df, retained_df, keys, match_nulls=True).where(
        ~is_retained
    )


def take_ordered(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first `limit` rows with a zero-based `position` column.

    The rows are located using only the sort columns. Integer sort columns then provide a range
    filter that lets a Parquet scan skip nearly all data in the other columns.
    """
    sort_keys_df = df.select(*order_by)
    first_rows = sort_keys_df.orderBy(*order_by).take(limit)
    for name, dtype in sort_keys_df.dtypes:
        values = [row[name] for row in first_rows]
        if dtype in ("int", "bigint") and values and None not in values:
            df = df.where(col(name).between(min(values), max(values)))
    position = row_number().over(Window.orderBy(*order_by)).cast("bigint") - 1
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from `start` without moving all rows to a single partition.

    The rows are range-partitioned, numbered within each partition and checkpointed, since range
    bounds are sampled and would change on recomputation. Per-partition row counts then give the
    offsets that make the numbers consecutive.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_slice": spark_partition_id(),
        output_column: monotonically_increasing_id(),
    }
    numbered_df = checkpoint(sorted_df.withColumns(id_columns))
    partition_stats = sorted(
        numbered_df.groupBy("_slice").agg(F.min(output_column), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = start - min_id
        start += row_count
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
    return numbered_df.withColumn(output_column, col(output_column) + offset).drop(
        "_slice"
    )


def range_bucket(df: DataFrame, column: str, num_buckets: int) -> Column:
    """Return a zero-based bucket index that splits a numeric column at approximate quantiles."""
    bounds = df.approxQuantile(
        column, [index / num_buckets for index in range(1, num_buckets)], 0.01
    )
    return sum(((col(column) > bound).cast("int") for bound in bounds), lit(0))
