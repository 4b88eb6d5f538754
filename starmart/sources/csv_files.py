"""Read and write well-formed CSV files with Spark's built-in CSV data source.

Use `starmart.sources.csv_lines` for files that may contain malformed lines.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    struct,
    when,
)

from starmart.functions.columns import quoted
from starmart.functions.text import LENIENT_PATTERNS
from starmart.operators.inference import infer_column_types
from starmart.operators.reshape import unpivot_columns, nan_to_null, union_all

# Spark's name for a first column with an empty header, which usually holds row numbers.
UNNAMED_COLUMN = "_c0"

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep each file small.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files with headers. Null, NaN and "" become empty fields."""
    writer = nan_to_null(df).write.options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path, emptyValue="", lineSep="\n"
    )


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_csv`, given the schema it was written with."""
    reader = spark.read.options(**_DIALECT).schema(schema)
    return reader.csv(
        path, multiLine=True, lineSep="\n", mode="FAILFAST", enforceSchema=False
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    infer: bool = True,
    missing: Sequence[str] = (),
    multiline: bool = False,
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file, folder or glob, failing on any malformed line or value.

    Each file is parsed with its own header, and its missing columns are null. Empty fields and the
    `missing` markers are null in any column. Columns in `types` are cast to the given types. Other
    types are inferred from all values in a second scan, or left as strings if `infer` is false.
    `multiline` allows line breaks in values but limits parallelism to one task per file. `position`
    names an extra column for sorting the rows in file order.
    """
    row_id = monotonically_increasing_id().alias("serial")
    position_col = struct("_metadata.file_path", "_metadata.file_block_start", row_id)
    reader = spark.read.options(**_DIALECT, multiLine=multiline, mode="FAILFAST")
    raw_df = union_all(
        reader.csv(files).withColumns({position: position_col} if position else {})
        for files in _group_by_header(spark, path)
    )
    if missing:
        raw_df = raw_df.replace(list(missing), None)
    types = {
        name: dtype for name, dtype in (types or {}).items() if name in raw_df.columns
    }
    if infer and (
        untyped := [name for name in raw_df.columns if name not in (*types, position)]
    ):
        types |= infer_column_types(
            unpivot_columns(raw_df, untyped, "string"), LENIENT_PATTERNS
        )
    return raw_df.withColumns(
        {name: _checked_cast(name, dtype) for name, dtype in types.items()}
    )


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path, or any file it matches, has a CSV extension."""
    files = spark.read.text(path).inputFiles()
    return any(
        re.search(r"\.csv(\.\w+)?/?$", name, re.IGNORECASE) for name in (path, *files)
    )


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Detect multiline values by checking for a line with an odd number of quotes."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()


def as_position(row_number: str, file_path: str = "''") -> Column:
    """Wrap a row number in `read_csv`'s position struct, to allow unions with other tables."""
    return expr(
        f"struct({file_path} AS file_path, 0L AS file_block_start, {row_number} AS serial)"
    )


def _group_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group files by header line, since Spark applies one header to all files in a read."""
    text_df = spark.read.text(path)
    if len(text_df.inputFiles()) < 2:
        return [[path]]
    lines = text_df.where("_metadata.file_block_start = 0 AND trim(value) != ''")
    indexed = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id()
    )
    headers = (
        indexed.toDF("file", "line", "serial")
        .groupBy("file")
        .agg(min_by("line", "serial"))
    )
    groups = defaultdict(list)
    for file, header in sorted(headers.collect()):
        is_multiline = header.count('"') % 2
        groups[file if is_multiline else header].append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file))
        )
    return list(groups.values()) if len(groups) > 1 else [[path]]


def _checked_cast(name: str, data_type: str) -> Column:
    raw_value = col(quoted(name))
    error = raise_error(
        concat(lit(f"MALFORMED {data_type} in column {name}: "), raw_value)
    )
    return when(raw_value.isNotNull(), coalesce(raw_value.try_cast(data_type), error))
