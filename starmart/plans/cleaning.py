"""Build the cleaned table from raw files: one row per transaction, with a defined ordering.

Deduplication keeps the first record in input order, regardless of timestamp or content. Nothing
else is filtered or repaired. The output table records that order in the `INPUT_ORDER` columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from starmart import storage
from starmart.model import INPUT_ORDER, TRANSACTION_TYPES, TRANSACTIONS_TABLE
from starmart.operators.ordering import keep_first
from starmart.operators.reshape import drop_columns, require_columns, union_all
from starmart.scratch import scratch_scope, stage
from starmart.session import run_concurrently
from starmart.sources import csv_lines
from starmart.sources.csv_files import (
    UNNAMED_COLUMN,
    as_position,
    is_csv_path,
    read_csv,
)
from starmart.sources.csv_lines import MISSING_MARKERS
from starmart.sources.parquet import write_parquet


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV history files.

    Empty fields and the `missing` markers are read as null in any column. `multiline` allows line
    breaks inside values, which makes files non-splittable. A malformed line fails the job unless
    `set_aside` specifies a quarantine directory; in that mode, unknown columns are kept in a map.
    """

    missing: tuple[str, ...] = ()
    multiline: bool = False
    set_aside: str | None = None

    def __post_init__(self):
        if self.multiline and self.set_aside:
            raise ValueError(
                "lines can be set aside only where each line is one record"
            )


def read_history(
    spark: SparkSession, paths: Sequence[str], csv: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read and union files, directories or globs: CSV by file name, else Parquet with `row_no`."""
    csv_paths = {path for path in paths if is_csv_path(spark, path)}

    def read_source(index: int) -> DataFrame:
        path = paths[index]
        if path not in csv_paths:
            df = require_columns(spark.read.parquet(path), ["row_no"], path)
            return df.withColumn("row_no", as_position("row_no")) if csv_paths else df
        if csv.set_aside:
            return _read_csv_with_quarantine(
                spark, path, csv.missing, f"{csv.set_aside}/input={index + 1}"
            )
        column_types = {UNNAMED_COLUMN: "string", **TRANSACTION_TYPES}
        options = {
            "missing": csv.missing,
            "multiline": csv.multiline,
            "position": "row_no",
        }
        return read_csv(spark, path, column_types, **options).drop(UNNAMED_COLUMN)

    return combine(run_concurrently(spark, read_source, range(len(paths))))


def combine(source_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union history sources by column name, tagging each row with its source index and position."""
    tagged_dfs = []
    for index, df in enumerate(source_dfs):
        require_columns(
            df, ["trans_num", "row_no"], f"input {index + 1} of {len(source_dfs)}"
        )
        tagged_dfs.append(
            df.withColumns({"_source": lit(index), "_row": col("row_no")})
        )
    return union_all(tagged_dfs)


def clean(combined_df: DataFrame) -> DataFrame:
    """Deduplicate transactions, keeping the first row in input order, and drop `row_no`."""
    return keep_first(drop_columns(combined_df, ["row_no"]), ["trans_num"], INPUT_ORDER)


@scratch_scope()
def clean_history(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_path: str,
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Clean history files into a Parquet table, preserving unknown columns, and return the table."""
    return write_parquet(clean(read_history(spark, input_paths, csv)), output_path)


@scratch_scope()
def clean_csv_paths(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_path: str,
    missing: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Run `clean_delivery` on CSV files. Earlier files take precedence during deduplication."""
    return clean_delivery(
        csv_lines.read_lines(spark, input_paths), output_path, missing
    )


@scratch_scope()
def clean_delivery(
    lines: DataFrame, output_path: str, missing: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Split raw CSV lines into the `cleaned` and `rejected` tables, and return `cleaned`.

    Lines are ordered by `file_no`, if present, then by `line_id`. A rejected line never displaces
    a later valid record of the same transaction. All unknown columns are kept as strings in the
    `extra_columns` map, so every batch is written with the same schema.
    """
    spark = lines.sparkSession
    records_df = _stage_parsed_records(csv_lines.with_file_number(lines), missing)
    valid_df = csv_lines.accepted(records_df).withColumnRenamed("file_no", "_source")
    outputs = {
        "cleaned": keep_first(
            valid_df.selectExpr("*", "line_id AS _row"), ["trans_num"], INPUT_ORDER
        ),
        "rejected": csv_lines.rejected(records_df),
    }
    with storage.replacing(spark, output_path) as staging_path:
        run_concurrently(
            spark,
            lambda name: outputs[name].write.parquet(f"{staging_path}/{name}"),
            outputs,
        )
    return spark.read.schema(outputs["cleaned"].schema).parquet(
        f"{output_path}/cleaned"
    )


def resolve_fraud_flag(records_df: DataFrame) -> DataFrame:
    """Convert the parsed fraud flag to the warehouse's boolean type and add `flag_source`.

    The declared default applies only when the column is absent from the file. An empty value
    (missing) or an unrecognized number (invalid) stays null.
    """
    field = TRANSACTIONS_TABLE.field("is_fraud")
    is_column_absent = ~array_contains("header", field.name)
    flag = field.converted("bigint")
    flag_source = (
        when(is_column_absent, "default")
        .when(isnull(field.name), "missing")
        .when(isnull(flag), "invalid")
        .otherwise("given")
    )
    return records_df.withColumns(
        {
            field.name: when(is_column_absent, expr(field.default)).otherwise(flag),
            "flag_source": flag_source,
        }
    )


def _stage_parsed_records(lines: DataFrame, missing: Sequence[str]) -> DataFrame:
    records_df = csv_lines.parse_records(lines, TRANSACTION_TYPES, missing).drop(
        "header"
    )
    return stage(
        records_df.withColumn("raw_line", when(isnotnull("reason"), col("raw_line")))
    )


def _read_csv_with_quarantine(
    spark: SparkSession, path: str, missing: Sequence[str], quarantine_path: str
) -> DataFrame:
    records_df = _stage_parsed_records(csv_lines.read_lines(spark, [path]), missing)
    write_parquet(csv_lines.rejected(records_df), quarantine_path)
    valid_df = csv_lines.accepted(records_df).withColumn(
        "row_no", as_position("line_id", "file_name")
    )
    return valid_df.drop("file_no", "file_name", "line_id")
