"""Import CSV files of unknown schema into a single typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from starmart import storage
from starmart.functions.columns import quoted
from starmart.model import INPUT_ORDER
from starmart.operators import profiling
from starmart.operators.inference import infer_column_types
from starmart.operators.joins import lookup
from starmart.operators.reshape import unpivot_columns
from starmart.scratch import scratch_scope, stage
from starmart.session import run_concurrently
from starmart.sources import csv_lines
from starmart.sources.csv_files import UNNAMED_COLUMN
from starmart.sources.csv_lines import MISSING_MARKERS

_PROFILE_SCHEMA = (
    "position int, column_name string, data_type string,"
    " present_values bigint, missing_values bigint, distinct_values bigint"
)


@scratch_scope()
def import_csv_paths(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_path: str,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Run `import_delivery` on files, directories or globs, in the order given."""
    return import_delivery(
        csv_lines.read_lines(spark, input_paths), output_path, missing
    )


@scratch_scope()
def import_delivery(
    lines: DataFrame, output_path: str, missing: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Split raw CSV lines into the `imported` and `rejected` tables, and return `imported`.

    The schema is the union of all headers. Each column gets the narrowest type that fits its values
    after `missing` markers become null. Malformed lines and repeated headers are rejected, and the
    `INPUT_ORDER` columns record the order of the remaining rows. Columns whose names would collide
    in Parquet are renamed, with the original name stored in the column metadata as `header`.
    """
    spark = lines.sparkSession
    lines = csv_lines.with_file_number(lines)
    headers_df = stage(csv_lines.extract_file_headers(lines))
    header_names = _get_ordered_header_names(headers_df)
    column_names = _sanitize_column_names(header_names)
    records_df = stage(_align_fields(lines, headers_df, header_names, missing))

    string_cols = [
        col("cells")[index].alias(name) for index, name in enumerate(column_names)
    ]
    untyped_df = records_df.where("reason IS NULL").select(*string_cols, *INPUT_ORDER)
    column_types = (
        infer_column_types(unpivot_columns(untyped_df, column_names, "string"))
        if column_names
        else {}
    )
    typed_cols = [
        col(quoted(name))
        .cast(column_types.get(name, "string"))
        .alias(name, metadata={"header": header})
        for name, header in zip(column_names, header_names)
    ]
    outputs = {
        "imported": untyped_df.select(*typed_cols, *INPUT_ORDER),
        "rejected": records_df.where("reason IS NOT NULL").drop("cells", *INPUT_ORDER),
    }
    with storage.replacing(spark, output_path) as staging_path:
        run_concurrently(
            spark,
            lambda name: outputs[name].write.parquet(f"{staging_path}/{name}"),
            outputs,
        )
    return spark.read.parquet(f"{output_path}/imported")


def profile_import(imported_df: DataFrame) -> DataFrame:
    """Return each column's header name, type, and non-null, null and distinct value counts."""
    data_df = imported_df.drop(*INPUT_ORDER)
    if not data_df.columns:
        return imported_df.sparkSession.createDataFrame([], _PROFILE_SCHEMA)
    headers = lit([field.metadata["header"] for field in data_df.schema])
    profile_df = lookup(
        profiling.profile_completeness(data_df),
        profiling.count_distinct_values(data_df),
        ["column_name"],
    )
    renamed_df = profile_df.withColumn(
        "column_name", element_at(headers, col("position"))
    )
    return renamed_df.fillna({"distinct_values": 0})


def _get_ordered_header_names(headers_df: DataFrame) -> list[str]:
    occurrences_df = headers_df.select(
        "header_place", posexplode("header").alias("position", "name")
    )
    first_occurrences = (
        occurrences_df.groupBy("name")
        .agg(F.min(struct("header_place", "position")))
        .collect()
    )
    return [name for name, _ in sorted(first_occurrences, key=lambda row: row[1])]


def _sanitize_column_names(header_names: Sequence[str]) -> list[str]:
    used_names, column_names = set(INPUT_ORDER), []
    for name in header_names:
        name = name or UNNAMED_COLUMN
        while name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        column_names.append(name)
    return column_names


def _align_fields(
    lines: DataFrame,
    headers_df: DataFrame,
    header_names: Sequence[str],
    missing: Sequence[str],
) -> DataFrame:
    """Return each data line with its `cells` in `header_names` order, or its rejection `reason`."""
    target_names = lit(list(header_names)).cast("array<string>")
    field_indices = transform(
        target_names, lambda name: array_position("header", name).cast("int") - 1
    )
    reason = expr(
        f"IF(fields <=> header, 'repeated_header', {csv_lines.MALFORMED_REASON_SQL})"
    )
    cells = transform(
        "places", lambda index: csv_lines.null_if_missing(get("fields", index), missing)
    )
    return (
        csv_lines.extract_data_lines(
            lines, headers_df.withColumn("places", field_indices)
        )
        .withColumn("reason", reason)
        .select(
            *["line_id", "file_name", "reason"],
            when(isnotnull("reason"), col("raw_line")).alias("raw_line"),
            when(isnull("reason"), cells).alias("cells"),
            *[
                col(source_col).alias(name)
                for source_col, name in zip(("file_no", "line_id"), INPUT_ORDER)
            ],
        )
    )
