"""Queries that ingest and audit raw CSV lines."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model import TRANSACTION_COLUMNS, TRANSACTION_TYPES
from starmart.operators.reshape import select_columns
from starmart.plans import cleaning, importing
from starmart.queries.dataset import Dataset
from starmart.scratch import scratch_folder
from starmart.sources import csv_lines


def clean_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines, then save and return the first valid line per transaction."""
    output_path = f"{scratch_folder(spark, 'clean')}/delivery"
    cleaned_df = cleaning.clean_delivery(_read_csv_lines(spark, data_dir), output_path)
    return select_columns(cleaned_df, ["line_id", *TRANSACTION_COLUMNS])


def import_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import files of unknown schema into one typed table and profile its columns."""
    output_path = f"{scratch_folder(spark, 'import')}/delivery"
    return importing.profile_import(
        importing.import_delivery(_read_csv_lines(spark, data_dir), output_path)
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that cannot be parsed as transactions, with the rejection reason."""
    return csv_lines.rejected(
        csv_lines.parse_records(_read_csv_lines(spark, data_dir), TRANSACTION_TYPES)
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with missing, unexpected or reordered columns."""
    return csv_lines.audit_headers(
        _read_csv_lines(spark, data_dir), TRANSACTION_COLUMNS
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values."""
    return csv_lines.infer_types(_read_csv_lines(spark, data_dir))


def apply_fraud_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default the fraud flag to false in files that omit it and report each flag's source."""
    parsed_df = csv_lines.parse_records(
        _read_csv_lines(spark, data_dir), TRANSACTION_TYPES
    )
    flagged_df = cleaning.resolve_fraud_flag(csv_lines.accepted(parsed_df))
    return flagged_df.select("line_id", "trans_num", "is_fraud", "flag_source")


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("txn_csv_lines")
