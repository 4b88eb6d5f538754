"""Line-by-line parsing and validation of untrusted CSV deliveries.

A delivery is a DataFrame of lines (file_name, line_id, raw_line). The lowest line_id in a file is
its header, and every other non-empty line is one record. A field either contains no quotes, or is
fully quoted with inner quotes doubled. Whitespace is not trimmed.

Spark's CSV reader applies one header to all files, tolerates malformed quoting and does not report
why a line failed. This module joins each line to its own file's header instead, so one job can read
any number of layouts and a large file is split across many tasks.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starmart.functions.columns import alias_columns, concat_matching_names, quoted
from starmart.functions.text import STRICT_PATTERNS, parse_as
from starmart.operators.joins import lookup
from starmart.operators.reshape import union_all
from starmart.scratch import stage

# Field values treated as null, whether quoted or not. Empty fields are always null.
MISSING_MARKERS = ("NA", "N/A", "NaN", "NULL", "null")

# The reason a data line cannot be mapped to its header, or null if it is well-formed.
MALFORMED_REASON_SQL = """CASE WHEN fields IS NULL THEN 'quoting'
                      WHEN size(fields) != size(header) THEN 'field_count' END"""

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files, folders or globs as a delivery, in the order given; see `number_lines`."""
    scans = [with_file_position(spark.read.text(path)) for path in paths]
    return number_lines(
        union_all(
            scan.withColumn("file_no", lit(index)) for index, scan in enumerate(scans)
        )
    )


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Add the file name and split offset to each line of a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS raw_line",
        "0 AS file_no",
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Number the lines from `with_file_position` without shuffling their text.

    `line_id` is the 1-based line number within the file. `file_no` ranks the files.
    """
    lines = stage(raw_lines.withColumn("serial", monotonically_increasing_id()))
    split_keys = ["file_no", "file_name", "split_start"]
    # These windows stay small because they process only one row per input split.
    file_window = Window.partitionBy("file_no", "file_name").orderBy("split_start")
    lines_before = F.sum("lines").over(file_window) - col("lines")
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.min("serial").alias("first_serial"), count("*").alias("lines"))
        .select(
            *split_keys,
            (lines_before + 1 - col("first_serial")).alias("shift"),
            dense_rank()
            .over(Window.orderBy("file_no", "file_name"))
            .alias("file_rank"),
        )
    )
    return lookup(lines, stage(split_offsets), split_keys).selectExpr(
        "file_rank AS file_no", "file_name", "serial + shift AS line_id", "raw_line"
    )


def with_file_number(lines: DataFrame) -> DataFrame:
    """Add a constant `file_no` if it is missing, in which case `line_id` is global across files."""
    return lines if "file_no" in lines.columns else lines.withColumn("file_no", lit(0))


def split_fields(line: str) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    return expr(rf"""CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z' THEN transform(
                regexp_extract_all(',' || {line}, r',({_FIELD_PATTERN})'),
                field -> IF(
                    startswith(field, '"'),
                    replace(substring(field, 2, length(field) - 2), '""', '"'),
                    field))
        END""")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header` fields, header line ID (`header_id`) and `data_lines` count.

    An empty or malformed header has no fields. `header_place` is the sort key for file order.
    """
    file_stats = (
        with_file_number(lines)
        .groupBy("file_name")
        .agg(
            F.min("file_no").alias("file_no"),
            F.min("line_id").alias("header_id"),
            min_by("raw_line", "line_id").alias("text"),
            expr("count_if(raw_line != '')").alias("filled"),
        )
    )
    return file_stats.select(
        "file_name",
        "header_id",
        struct("file_no", "header_id").alias("header_place"),
        coalesce(when(expr("text != ''"), split_fields("text")), array()).alias(
            "header"
        ),
        expr("filled - int(text != '')").alias("data_lines"),
    )


def extract_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each data line to its file's `extract_file_headers` row and split it into `fields`."""
    joined = lookup(lines.where("raw_line != ''"), headers, ["file_name"])
    return joined.where("line_id > header_id").withColumn(
        "fields", split_fields("raw_line")
    )


def null_if_missing(field: Column, null_values: Sequence[str]) -> Column:
    """Return the field, or null if it is empty or in `null_values`."""
    return when(~field.isin("", *null_values), field)


def audit_headers(lines: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Compare each file's header with the expected columns and their order."""
    expected = _names(expected_columns)
    return extract_file_headers(lines).select(
        "file_name",
        "data_lines",
        size("header").alias("header_fields"),
        array_join(sort_array(array_except(expected, "header")), ",").alias(
            "absent_columns"
        ),
        array_join(sort_array(_unknown_names(expected_columns)), ",").alias(
            "unknown_columns"
        ),
        (
            array_intersect("header", expected) != array_intersect(expected, "header")
        ).alias("reordered"),
    )


def parse_records(
    lines: DataFrame,
    types: Mapping[str, str],
    null_values: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Parse each data line into typed columns, keeping the input columns.

    `reason` is null for a valid line, otherwise quoting, field_count or bad_value. For bad_value,
    `bad_columns` lists the columns that failed to parse. Missing values and columns are null.
    `header` holds the file's column names, and `extra_columns` maps unknown ones to raw values.
    """
    field_indexes = {
        f"_at_{i}": (array_position("header", name) - 1).cast("int")
        for i, name in enumerate(types)
    }
    # Staging gives the headers a known size, so the join avoids a shuffle when they are small.
    headers = stage(
        extract_file_headers(lines).withColumns(
            {**field_indexes, "_unknown": _unknown_names(types)}
        )
    )
    passthrough_columns = [*map(quoted, lines.columns), "header"]
    raw_df = _extract_data_lines_with_nulls(lines, headers, null_values).selectExpr(
        *passthrough_columns,
        f"{MALFORMED_REASON_SQL} AS _shape",
        """map_from_arrays(
               _unknown, transform(_unknown, name -> get(fields, array_position(header, name) - 1))
           ) AS extra_columns""",
        *[
            f"get(fields, {index_col}) AS _text_{i}"
            for i, index_col in enumerate(field_indexes)
        ],
    )
    typed_df = raw_df.withColumns(
        {
            name: parse_as(f"_text_{i}", dtype)
            for i, (name, dtype) in enumerate(types.items())
        }
    )
    parse_failures = {
        name: expr(
            f"_shape IS NULL AND _text_{i} IS NOT NULL AND {quoted(name)} IS NULL"
        )
        for i, (name, dtype) in enumerate(types.items())
        if dtype != "string"
    }
    validated_df = typed_df.withColumn(
        "bad_columns", nullif(concat_matching_names(parse_failures), lit(""))
    )
    # The explode yields exactly one row. It blocks predicate pushdown of filters on `reason` below
    # the projections, which would split the line again for every column.
    return validated_df.selectExpr(
        *passthrough_columns,
        *map(quoted, types),
        "extra_columns",
        "explode(array(coalesce(_shape, nvl2(bad_columns, 'bad_value', NULL)))) AS reason",
        "bad_columns",
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return records.where("reason IS NULL").drop("raw_line", "reason", "bad_columns")


def rejected(records: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with the rejection reason."""
    return records.where("reason IS NOT NULL").select(
        "line_id", "file_name", "raw_line", "reason", "bad_columns"
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that matches all non-null values, per file and column."""
    headers = stage(extract_file_headers(lines))
    values = (
        _extract_data_lines_with_nulls(lines, headers, MISSING_MARKERS)
        .selectExpr(
            "file_name", "posexplode(IF(size(fields) = size(header), fields, NULL))"
        )
        .where("col IS NOT NULL")
    )
    column_names = headers.selectExpr(
        "file_name", "posexplode(header) AS (pos, column_name)"
    )
    non_null_count = count("col")
    candidates = [
        when(count(parse_as("col", dtype)) == non_null_count, dtype)
        for dtype in STRICT_PATTERNS
    ]
    aggregations = {
        "present_values": non_null_count,
        "inferred_type": when(non_null_count > 0, coalesce(*candidates, lit("string"))),
    }
    column_stats = values.groupBy("file_name", "pos").agg(*alias_columns(aggregations))
    return lookup(column_names, column_stats, ["file_name", "pos"]).selectExpr(
        "file_name",
        "pos + 1 AS position",
        "column_name",
        "coalesce(present_values, 0) AS present_values",
        "inferred_type",
    )


def _extract_data_lines_with_nulls(
    lines: DataFrame, headers: DataFrame, null_values: Sequence[str]
) -> DataFrame:
    """Like `extract_data_lines`, but replace missing values in `fields` with null."""
    fields = transform("fields", lambda field: null_if_missing(field, null_values))
    return extract_data_lines(lines, headers).withColumn("fields", fields)


def _names(names: Iterable[str]) -> Column:
    return lit(list(names))


def _unknown_names(expected_columns: Iterable[str]) -> Column:
    return array_except("header", _names([*expected_columns, ""]))
