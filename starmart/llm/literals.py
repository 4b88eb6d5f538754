"""Large literals for SQL expressions, including hash tables for fast lookups."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    transform,
    try_element_at,
)

_ENTRIES_PER_BUCKET = 3


def with_literal(
    df: DataFrame,
    name: str,
    build_expr: Callable[[Column], Column],
    scalar_df: DataFrame,
) -> DataFrame:
    """Add column `name` by applying `build_expr` to the single value in `scalar_df`.

    The value is inlined as a literal through a session variable. This preserves Spark's binary row
    format, so tasks read it as one block of bytes and query plans do not print its contents.
    """
    spark = df.sparkSession
    variable = f"literal_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {variable} {scalar_df.dtypes[0][1]}")
    try:
        spark.sql(f"SET VAR {variable} = (SELECT * FROM {{cell}})", cell=scalar_df)
        return df.withColumn(name, build_expr(col(variable)))
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {variable}")


def build_hash_table(entries: DataFrame, size: int) -> DataFrame:
    """Aggregate about `size` (`key`, `value`) rows into a single hash table value for `find`.

    Spark map lookups are linear scans, so the table is an array of small maps indexed by key hash.
    """
    num_buckets = size // _ENTRIES_PER_BUCKET + 1
    entry = struct("key", "value").alias("entry")
    hashed = entries.select(
        pmod(F.hash("key"), lit(num_buckets)).cast("bigint").alias("id"), entry
    )
    buckets = (
        hashed.unionByName(
            entries.sparkSession.range(num_buckets), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(collect_list("entry").alias("entries"))
    )
    sorted_buckets = sort_array(collect_list(struct("id", "entries")))
    return buckets.select(
        transform(sorted_buckets, lambda b: map_from_entries(b["entries"]))
    )


def find(table: Column, key: Column) -> Column:
    """Look up `key` in a table from `build_hash_table`, returning null if it is missing."""
    return try_element_at(table[pmod(F.hash(key), F.size(table))], key)
