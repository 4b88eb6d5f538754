"""Incremental loads that merge the feed into a writable copy of the production warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starmart.operators.joins import flag_matched
from starmart.plans import audits, card_activity, incremental
from starmart.plans.summaries import MonthlySummary
from starmart.plans.warehouse import Warehouse
from starmart.queries.dataset import Dataset
from starmart.scratch import scratch_folder

_FEED_BATCHES = 3


def merge_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new merchants, preserving existing IDs, and return the full dimension."""
    merchant_df, feed_df = Dataset(spark, data_dir).tables("wh_merchant", "txn_feed")
    warehouse = _writable_copy(spark, merchant=merchant_df)
    inserted_df = incremental.merge_merchants(warehouse, feed_df)
    return flag_matched(
        warehouse.table("merchant").read(), inserted_df, ["merchant_id"], "is_new"
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the feed (SCD Type 1) and return the full dimension."""
    customer_df, feed_df = Dataset(spark, data_dir).tables("wh_customer", "txn_feed")
    warehouse = _writable_copy(spark, customer=customer_df)
    upserted_df = incremental.upsert_customers(warehouse, feed_df)
    merged_df = flag_matched(
        warehouse.table("customer").read(), upserted_df, ["customer_id"], "written"
    )
    merged_df = flag_matched(merged_df, customer_df, ["customer_id"], "existed")
    change_type = expr("IF(existed, IF(written, 'updated', 'unchanged'), 'inserted')")
    return merged_df.withColumn("change_type", change_type).drop("written", "existed")


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension by full years to cover the feed and return all its rows."""
    date_df, feed_df = Dataset(spark, data_dir).tables("wh_date", "txn_feed")
    warehouse = _writable_copy(spark, date=date_df)
    inserted_df = incremental.extend_calendar(warehouse, feed_df)
    return flag_matched(
        warehouse.table("date").read(), inserted_df, ["date_id"], "is_new"
    )


def append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the dimensions, then append and return the feed's new transactions."""
    dataset = Dataset(spark, data_dir)
    warehouse = _writable_copy(spark, **dataset.warehouse()._asdict())
    return incremental.append_transactions(warehouse, dataset.table("txn_feed"))


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected amounts and fraud flags into the fact table and return all its rows."""
    transactions_df, feed_df = Dataset(spark, data_dir).tables(
        "wh_transactions", "txn_feed"
    )
    warehouse = _writable_copy(spark, transactions=transactions_df)
    corrected_df = incremental.apply_corrections(warehouse, feed_df)
    merged_df = (
        warehouse.table("transactions")
        .read()
        .select("transaction_id", "amt", "is_fraud")
    )
    return flag_matched(merged_df, corrected_df, ["transaction_id"], "corrected")


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly category totals, merge in the feed in batches, and return the result."""
    dataset = Dataset(spark, data_dir)
    star = dataset.warehouse("date", "merchant")
    feed_df = dataset.table("txn_feed")
    summary = MonthlySummary.open(star, scratch_folder(spark, "summary"))
    summary.fold(feed_df, _FEED_BATCHES)
    return summary.read()


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each card's address history with validity periods (SCD Type 2)."""
    return card_activity.build_address_history(Dataset(spark, data_dir).cleaned())


def customer_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map customer IDs from a full rebuild to those in the production warehouse."""
    dataset = Dataset(spark, data_dir)
    return audits.customer_id_crosswalk(dataset.cleaned(), dataset.table("wh_customer"))


def _writable_copy(spark: SparkSession, **tables: DataFrame) -> Warehouse:
    return Warehouse.copy_of(spark, scratch_folder(spark, "warehouse"), **tables)
