"""Queries that validate the export against the warehouse schema and constraints."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CUSTOMER_TABLE, TRANSACTIONS_TABLE
from starmart.operators.constraints import conform_to_schema
from starmart.plans import validation
from starmart.queries.dataset import Dataset


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a null or duplicate primary key."""
    return validation.count_primary_key_violations(Dataset(spark, data_dir).export())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions that reference a nonexistent customer, merchant or date."""
    return validation.count_foreign_key_violations(Dataset(spark, data_dir).export())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in columns declared NOT NULL."""
    return validation.count_value_violations(
        Dataset(spark, data_dir).export(), ["not_null"]
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strings that exceed their declared maximum length."""
    return validation.count_value_violations(
        Dataset(spark, data_dir).export(), ["length"]
    )


def check_type_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numbers, dates, times and flags that are invalid for their declared type."""
    return validation.count_value_violations(
        Dataset(spark, data_dir).export(), ["type_domain"]
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys and dimension members with no transactions."""
    return validation.find_unmatched_keys(Dataset(spark, data_dir).export())


def calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing or incorrect dates in the exported date dimension, and their transactions."""
    return validation.find_calendar_errors(Dataset(spark, data_dir).export())


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform exported transactions to the declared column names, order and types."""
    return conform_to_schema(
        Dataset(spark, data_dir).table("export_transactions"), TRANSACTIONS_TABLE
    )


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform exported customers to the declared column names, order and types."""
    return conform_to_schema(
        Dataset(spark, data_dir).table("export_customer"), CUSTOMER_TABLE
    )
