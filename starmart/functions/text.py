"""Strict string parsing, and text normalization for comparing spellings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    trim,
)

from starmart.functions.columns import ColumnOrName, quoted

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Required format for each type, narrowest type first. Spark's casts alone are more lenient: they
# trim spaces, and parse "1d" as a double and "2020" as a date.
STRICT_PATTERNS = {
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN} {_TIME_PATTERN}(?:[.][0-9]{{1,6}})?",
}

# These also accept other valid formats produced by external tools.
LENIENT_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?(?:(?:[0-9]++[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}(?:[ T][0-9]{{2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:[.][0-9]+)?)?)?",
    "boolean": "(?i:true|false)",
}


def parse_as(
    name: str, data_type: str, patterns: Mapping[str, str] = STRICT_PATTERNS
) -> Column:
    """Parse a string column as `data_type`. Values that don't match its pattern become null."""
    if data_type == "string":
        return F.col(quoted(name))
    return _cast_if_matches(name, patterns[data_type], data_type)


def parse_time(name: str) -> Column:
    """Return the string value if it matches HH:mm:ss exactly, otherwise null."""
    return _cast_if_matches(name, _TIME_PATTERN, "string")


def _cast_if_matches(name: str, regex: str, data_type: str) -> Column:
    col = quoted(name)
    return expr(
        rf"CASE WHEN {col} RLIKE r'\A{regex}\z' THEN try_cast({col} AS {data_type}) END"
    )


def lower_trim(text: ColumnOrName) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC, lowercase, trim and collapse repeated spaces.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF. Apply this to
    distinct values rather than to every row.
    """
    normalize_udf = pandas_udf(
        lambda series: series.str.normalize("NFC").str.lower(), "string"
    )
    return regexp_replace(trim(normalize_udf(text)), " +", " ")
