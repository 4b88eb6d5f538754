"""Infer the types of string columns from all of their values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, isnotnull, lit, when

from starmart.functions.text import STRICT_PATTERNS, parse_as

# Integers with 16 or more digits, such as card numbers, can lose precision as doubles.
_LONG_INTEGER = r"\A[+-]?[0-9]{16,}\z"


def infer_column_types(
    values_df: DataFrame, patterns: Mapping[str, str] = STRICT_PATTERNS
) -> dict[str, str]:
    """Map each `column_name` to the first type in `patterns` matching every `value`, or string."""
    type_checks = {
        dtype: isnotnull(parse_as("value", dtype, patterns)) for dtype in patterns
    }
    type_checks["double"] &= ~col("value").rlike(_LONG_INTEGER)
    inferred_type = coalesce(
        *[when(bool_and(type_checks[dtype]), dtype) for dtype in patterns]
    )
    return dict(
        values_df.groupBy("column_name")
        .agg(coalesce(inferred_type, lit("string")))
        .collect()
    )
