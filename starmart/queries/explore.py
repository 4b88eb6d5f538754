"""Data profiling and data quality queries for the history files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.model import (
    CATEGORICAL_COLUMNS,
    CARDHOLDER_COLUMNS,
    INPUT_ORDER,
    TRANSACTION_COLUMNS,
)
from starmart.operators import ordering, profiling, sketches, spelling
from starmart.operators.reshape import select_columns, union_all
from starmart.plans import audits, cleaning
from starmart.plans.standardizing import SPELLING_VARIANT_COLUMNS, TYPO_COLUMNS
from starmart.queries.dataset import HISTORY_TABLES, Dataset, source_name


def explore_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, missing values, duplicates, cards and time range in one row."""
    return audits.summarize_raw_data(Dataset(spark, data_dir).combined())


def combine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history files by column name and assign row numbers in input order."""
    combined_df = Dataset(spark, data_dir).combined()
    return _select_display_columns(
        ordering.with_row_number(combined_df, INPUT_ORDER, "position")
    )


def preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows in input order."""
    return _select_display_columns(
        ordering.take_ordered(Dataset(spark, data_dir).combined(), INPUT_ORDER)
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and the null and non-null counts of each raw column."""
    return profiling.profile_completeness(Dataset(spark, data_dir).raw())


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplicating by transaction number, content or full row would drop."""
    key_sets = {
        "trans_num": ["trans_num"],
        "content": TRANSACTION_COLUMNS,
        "whole_row": ["row_no", *TRANSACTION_COLUMNS],
    }
    return profiling.profile_duplicates(Dataset(spark, data_dir).raw(), key_sets)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dropped duplicate with the retained row and the columns that differ."""
    return audits.find_duplicate_conflicts(Dataset(spark, data_dir).combined()).select(
        source_name().alias("source"),
        col("_row").alias("row_no"),
        "trans_num",
        source_name("kept._source").alias("kept_source"),
        col("kept._row").alias("kept_row_no"),
        "differing_columns",
    )


def uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether card and transaction numbers are unique keys, before and after cleaning."""
    combined_df = Dataset(spark, data_dir).combined()
    return union_all(
        profiling.profile_uniqueness(df, ["cc_num", "trans_num"]).select(
            lit(stage_name).alias("stage"), "*"
        )
        for stage_name, df in (
            ("raw", combined_df),
            ("cleaned", cleaning.clean(combined_df)),
        )
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank every value of the categorical columns."""
    return profiling.rank_value_counts(
        Dataset(spark, data_dir).cleaned(), CATEGORICAL_COLUMNS
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each measure, including exact quartiles."""
    measures = ["amt", "city_pop", "home_lat", "home_long", "merch_lat", "merch_long"]
    return profiling.profile_numeric_columns(
        Dataset(spark, data_dir).cleaned(), measures
    )


def dependency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the functional dependencies card -> cardholder attributes and merchant -> category."""
    dependencies = {"cc_num": CARDHOLDER_COLUMNS, "merchant": ["category"]}
    return profiling.check_functional_dependencies(
        Dataset(spark, data_dir).cleaned(), dependencies
    )


def customer_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cardholder values that the customer dimension discards with those it retains."""
    return audits.find_cardholder_conflicts(Dataset(spark, data_dir).cleaned())


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values that differ only in case, whitespace or Unicode form."""
    counts_df = profiling.count_values(
        Dataset(spark, data_dir).cleaned(), SPELLING_VARIANT_COLUMNS
    )
    return spelling.find_spelling_variants(counts_df)


def likely_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare merchants, categories and cities one edit away from a much more common value."""
    counts_df = profiling.count_values(Dataset(spark, data_dir).cleaned(), TYPO_COLUMNS)
    return spelling.find_likely_typos(counts_df)


def invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that have the correct type but violate domain rules."""
    return audits.find_invalid_values(Dataset(spark, data_dir).cleaned())


def clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hour offsets between each file's two timestamps to detect mixed zones or skew."""
    offsets_df = audits.clock_offsets(Dataset(spark, data_dir).cleaned())
    return offsets_df.select(source_name().alias("source"), "*").drop("_source")


def file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in cards and categorical values between the two history files."""
    test_df, train_df = Dataset(spark, data_dir).tables(*HISTORY_TABLES)
    drift_df = profiling.measure_drift(
        test_df, train_df, ["cc_num", *CATEGORICAL_COLUMNS]
    )
    return drift_df.withColumnsRenamed(
        {"left_only": "test_only", "right_only": "train_only"}
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return sketches.profile_cardinality(
        Dataset(spark, data_dir).raw(), TRANSACTION_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which cards, merchants and cities appear in at least 1% of rows."""
    return sketches.estimate_frequent_values(
        Dataset(spark, data_dir).raw(), ["cc_num", "merchant", "city"]
    )


def _select_display_columns(numbered_df: DataFrame) -> DataFrame:
    with_source_df = numbered_df.withColumn("source", source_name())
    return select_columns(
        with_source_df, ["position", "source", "row_no", *TRANSACTION_COLUMNS]
    )
