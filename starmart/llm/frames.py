"""DataFrame helpers for avoiding column name collisions and applying Python UDFs to text."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmart.errors import MissingColumnError
from starmart.functions.columns import ColumnOrName, as_column


class AliasedFrame:
    """An input DataFrame with columns renamed to avoid collisions with intermediate columns.

    `aliases` maps each alias to an input column name. In `rows`, those columns use their alias and
    all others get positional names.
    """

    def __init__(self, df: DataFrame, **aliases: str):
        self._names = df.columns
        self._working = [f"_given_{position}" for position in range(len(self._names))]
        for alias, name in aliases.items():
            if name not in self._names:
                raise MissingColumnError(f"no column {name!r} among {self._names}")
            self._working[self._names.index(name)] = alias
        self.rows = df.toDF(*self._working)

    def restore(self, rows: DataFrame, **outputs: ColumnOrName) -> DataFrame:
        """Select the input columns from `rows` under their original names, then `outputs`."""
        output_names = {name.lower() for name in outputs}
        originals = [
            col(alias).alias(name)
            for alias, name in zip(self._working, self._names)
            if name.lower() not in output_names
        ]
        return rows.select(
            *originals, *[as_column(c).alias(name) for name, c in outputs.items()]
        )


def document_key(doc_id: ColumnOrName = "id", text: ColumnOrName = "text") -> Column:
    """Build a non-null sort key: id (nulls last), then text hash to break ties on duplicate ids."""
    return struct(
        isnull(doc_id).alias("nameless"),
        as_column(doc_id).alias("id"),
        xxhash64(text).alias("digest"),
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores if its scan would leave at least half idle.

    Spark sizes input splits for scanning, but a few megabytes of text take seconds to process.
    Tables with enough partitions are returned unchanged, so large inputs are never shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if 2 * rows.rdd.getNumPartitions() > parallelism
        else rows.repartition(parallelism)
    )


def to_utf8(text: ColumnOrName) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for reuse in `body`, as the initial value of an empty aggregate."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def if_else(condition: Column, then: Column, otherwise: Column) -> Column:
    """Call SQL `if`, which is cheaper than `when` inside lambdas, where Spark skips codegen."""
    return call_function("if", condition, then, otherwise)


def make_arrow_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap a scalar Python function as an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_batch(*columns: pa.Array) -> pa.Array:
        values = [(scalar.as_py() for scalar in column) for column in columns]
        return pa.array(map(func, *values), arrow_type, size=len(columns[0]))

    return arrow_udf(apply_batch, spark_type)
