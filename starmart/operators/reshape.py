"""Projections with column name validation, unions, and wide-to-long reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct

from starmart.errors import MissingColumnError
from starmart.functions.columns import quoted


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> DataFrame:
    """Return `df`, or raise `MissingColumnError` listing any missing columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks the column(s) {', '.join(missing)}"
        )
    return df


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return require_columns(df, names).selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns."""
    return require_columns(df, names).drop(*names)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two columns can swap names."""
    require_columns(df, new_names)
    return df.toDF(*[new_names.get(name, name) for name in df.columns])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {
            name: F.expr(f"IF(isnan({quoted(name)}), NULL, {quoted(name)})")
            for name in float_cols
        }
    )


def unpivot_columns(
    df: DataFrame, names: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns into (`keep`, column_name, value) rows, dropping null values."""
    cast_exprs = [
        f"cast({quoted(name)} AS {data_type}) AS {quoted(name)}" for name in names
    ]
    wide_df = df.selectExpr(*keep, *cast_exprs)
    return wide_df.unpivot(list(keep), None, "column_name", "value").where(
        "value IS NOT NULL"
    )


def with_placeholder_rows(
    df: DataFrame, column: str, labels: Sequence[str | int]
) -> DataFrame:
    """Add an otherwise null row per label, so that grouping by `column` includes every label."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(column)
    )
    return union_all([df, placeholders])


def aggregate_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Compute multiple rows of literals and global aggregates in a single scan."""
    structs = [
        struct(*[lit(expr).alias(name) for name, expr in row.items()]) for row in rows
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))
