"""Individual build steps, run in isolation to inspect their effect on the full input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.functions import dates
from starmart.functions.columns import alias_columns
from starmart.model import (
    CATEGORICAL_COLUMNS,
    CUSTOMERS,
    CARDHOLDER_COLUMNS,
    INPUT_ORDER,
    MERCHANTS,
    EVENT_TIME_COLUMN,
    TRANSACTIONS_TABLE,
    WAREHOUSE_TABLES,
)
from starmart.operators import constraints, dimensions, ordering, profiling, reshape
from starmart.plans import star, warehouse
from starmart.queries.dataset import Dataset, source_name
from starmart.scratch import scratch_folder, stage
from starmart.sources.csv_files import read_written_csv, write_csv
from starmart.sources.parquet import write_parquet


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse transactions with their stored schema."""
    return Dataset(spark, data_dir).table("wh_transactions")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw history as one Parquet table and read it back."""
    return write_parquet(
        Dataset(spark, data_dir).raw(), f"{scratch_folder(spark, 'save')}/raw"
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse transactions as CSV and read them back."""
    transactions_df = Dataset(spark, data_dir).table("wh_transactions")
    output_path = f"{scratch_folder(spark, 'export')}/transactions"
    write_csv(transactions_df, output_path)
    return read_written_csv(spark, output_path, transactions_df.schema.toDDL())


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history and feed by column name, filling missing columns with null."""
    return reshape.union_all(
        Dataset(spark, data_dir).tables("txn_test", "txn_train", "txn_feed")
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the card number and cardholder columns from the raw history."""
    return reshape.select_columns(
        Dataset(spark, data_dir).raw(), ["cc_num", *CARDHOLDER_COLUMNS]
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the row number column from the raw history."""
    return reshape.drop_columns(Dataset(spark, data_dir).raw(), ["row_no"])


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw merchant column to match the merchant dimension."""
    return reshape.rename_columns(Dataset(spark, data_dir).raw(), MERCHANTS.keys)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the date key and the time of day to every raw row."""
    return star.split_time(Dataset(spark, data_dir).raw())


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned rows by card number, keeping the entire first row."""
    cleaned_df = Dataset(spark, data_dir).cleaned()
    return ordering.keep_first(cleaned_df, ["cc_num"], INPUT_ORDER).drop(*INPUT_ORDER)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct (merchant, category) pairs with the source row where each first appears."""
    pairs_df = MERCHANTS.first_rows(Dataset(spark, data_dir).cleaned(), INPUT_ORDER)
    return pairs_df.select(*_source_row_columns(), "merchant_name", "category")


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based row numbers in input order after deduplication."""
    cleaned_df = Dataset(spark, data_dir).cleaned().select("trans_num", *INPUT_ORDER)
    return ordering.with_row_number(cleaned_df, INPUT_ORDER, "position").select(
        "position", "trans_num"
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each card a surrogate key in first-seen order, starting at 1."""
    return CUSTOMERS.keys_only().build(Dataset(spark, data_dir).cleaned(), INPUT_ORDER)


def left_join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each transaction's merchant ID with a null-safe join on name and category."""
    cleaned_df = Dataset(spark, data_dir).cleaned()
    staged_df = stage(cleaned_df.select("trans_num", *MERCHANTS.keys, *INPUT_ORDER))
    return MERCHANTS.attach_id(
        staged_df, stage(MERCHANTS.build(staged_df, INPUT_ORDER))
    ).drop(*INPUT_ORDER)


def left_join_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions to customers by card, keeping overlapping columns from both sides."""
    return star.with_customer(Dataset(spark, data_dir).cleaned())


def min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum date keys of the cleaned rows."""
    keyed_df = star.split_time(Dataset(spark, data_dir).cleaned())
    return keyed_df.agg(
        F.min("date_id").alias("first_id"), F.max("date_id").alias("last_id")
    )


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the date range of the cleaned rows to full calendar years."""
    return dimensions.get_year_range(
        Dataset(spark, data_dir).cleaned(), EVENT_TIME_COLUMN
    ).select(
        dates.year_start("first_year").alias("first_day"),
        dates.year_end("last_year").alias("last_day"),
    )


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every date in the years spanned by the cleaned rows."""
    return dimensions.generate_dates(
        dimensions.get_year_range(Dataset(spark, data_dir).cleaned(), EVENT_TIME_COLUMN)
    )


def to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw row's event time and birth date to timestamps without a time zone."""
    event_timestamp = dates.as_timestamp(EVENT_TIME_COLUMN)
    birth_timestamp = dates.as_timestamp("dob")
    return _derive_per_row(
        spark, data_dir, moment=event_timestamp, born=birth_timestamp
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the numeric yyyyMMdd date key for each raw row."""
    return _derive_per_row(spark, data_dir, date_id=dates.date_key(EVENT_TIME_COLUMN))


def time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the time of day (HH:mm:ss) for each raw row."""
    return _derive_per_row(
        spark, data_dir, trans_time=dates.time_of_day(EVENT_TIME_COLUMN)
    )


def year_from_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each warehouse transaction's year from its date key, without a dimension join."""
    transactions_df = Dataset(spark, data_dir).table("wh_transactions")
    return transactions_df.select(
        "transaction_id", dates.date_key_to_year("date_id").alias("year")
    )


def date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the calendar year for each raw row."""
    return _derive_calendar_attribute(spark, data_dir, "year")


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the quarter label (Q1 to Q4) for each raw row."""
    return _derive_calendar_attribute(spark, data_dir, "quarter")


def date_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month number (1 to 12) for each raw row."""
    return _derive_calendar_attribute(spark, data_dir, "month")


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month name for each raw row."""
    return _derive_calendar_attribute(spark, data_dir, "month_name")


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ISO 8601 week for each raw row."""
    return _derive_calendar_attribute(spark, data_dir, "week")


def date_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the day of the month for each raw row."""
    return _derive_calendar_attribute(spark, data_dir, "day")


def day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the weekday name for each raw row."""
    return _derive_calendar_attribute(spark, data_dir, "day_name")


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the cleaned table."""
    return profiling.shape(_read_cleaned_transactions(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and the null and non-null counts of each column in the cleaned table."""
    return profiling.profile_completeness(_read_cleaned_transactions(spark, data_dir))


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of the feed's messages, cards and transactions."""
    feed_df = Dataset(spark, data_dir).table("txn_feed")
    return profiling.profile_uniqueness(feed_df, ["feed_no", "cc_num", "trans_num"])


def frequency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feed's categorical values by descending frequency."""
    feed_df = Dataset(spark, data_dir).table("txn_feed")
    return profiling.rank_value_counts(feed_df, CATEGORICAL_COLUMNS)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the history and conform it to the declared schema."""
    star_schema = star.build_minimal_star(Dataset(spark, data_dir).cleaned())
    return constraints.conform_to_schema(star_schema.transactions, TRANSACTIONS_TABLE)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the four warehouse tables in the catalog and profile their columns."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    database = warehouse.load_warehouse(
        Dataset(spark, data_dir).warehouse(), warehouse_dir
    ).register()
    return reshape.union_all(
        profiling.profile_completeness(spark.table(f"{database}.{name}")).select(
            lit(name).alias("table_name"), "*"
        )
        for name in WAREHOUSE_TABLES
    )


def _read_cleaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).cleaned().drop(*INPUT_ORDER)


def _source_row_columns() -> list[Column]:
    return [source_name().alias("source"), col("_row").alias("row_no")]


def _derive_per_row(spark: SparkSession, data_dir: str, **values: Column) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .combined()
        .select(*_source_row_columns(), *alias_columns(values))
    )


def _derive_calendar_attribute(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return _derive_per_row(
        spark, data_dir, **{name: dates.calendar_attributes(EVENT_TIME_COLUMN)[name]}
    )
