"""Incrementally load the feed into a warehouse, without reassigning ids or rewriting stored data.

Each job computes and commits only the delta for its table. Jobs are idempotent: a rerun completes
any interrupted work and is otherwise a no-op. Each job returns the rows it wrote.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, when

from starmart.model import (
    CUSTOMER_TABLE,
    CUSTOMERS,
    MERCHANT_TABLE,
    MERCHANTS,
    EVENT_TIME_COLUMN,
    TRANSACTIONS_TABLE,
)
from starmart.operators import constraints
from starmart.operators.constraints import TableSpec
from starmart.operators.dimensions import Dimension, build_calendar
from starmart.operators.joins import lookup, anti_join_history, unmatched
from starmart.operators.ordering import keep_first, with_row_number
from starmart.operators.reshape import rename_columns
from starmart.plans.star import attach_ids, split_time
from starmart.plans.warehouse import Warehouse
from starmart.scratch import checkpoint, scratch_scope, stage
from starmart.session import run_concurrently
from starmart.sources.tables import Table

_TRANSACTION_SPEC_WITHOUT_IDS = TRANSACTIONS_TABLE.without("customer_id", "merchant_id")


def merge_merchants(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Insert the feed's new (merchant, category) pairs in arrival order."""
    table = warehouse.table("merchant")
    incoming_df = (
        _get_valid_messages(
            rename_columns(feed, MERCHANTS.keys), MERCHANT_TABLE.without("merchant_id")
        )
        .groupBy(*MERCHANTS.keys.values())
        .agg(F.min("feed_no").alias("feed_no"))
    )
    return table.append(_build_new_members(incoming_df, table.read(), MERCHANTS))


def upsert_customers(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert customers by card number, using the attributes of each card's latest valid message."""
    table = warehouse.table("customer")
    existing_df = table.read()
    spec = CUSTOMER_TABLE.without("customer_id")
    attributes = struct(*spec.without("cc_num").columns)
    latest_df = checkpoint(
        _get_valid_messages(feed, spec)
        .groupBy("cc_num")
        .agg(
            max_by(attributes, "feed_no").alias("sent"),
            F.min("feed_no").alias("feed_no"),
        )
    )
    updates_df = (
        lookup(existing_df, latest_df, ["cc_num"], how="inner")
        .where(attributes != col("sent"))
        .select("customer_id", "cc_num", "sent.*")
    )
    inserts_df = _build_new_members(
        latest_df.select("feed_no", "cc_num", "sent.*"), existing_df, CUSTOMERS
    )
    return table.upsert(updates_df.unionByName(inserts_df))


def extend_calendar(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Extend the date dimension to cover the feed's date range in whole years."""
    table = warehouse.table("date")
    existing_df = table.read()
    dates_df = existing_df.select("full_date").union(
        feed.select(col(EVENT_TIME_COLUMN).cast("date"))
    )
    missing_dates_df = unmatched(
        build_calendar(dates_df, "full_date"), existing_df, ["date_id"]
    )
    return table.append(_cast_to_match(missing_dates_df, existing_df))


@scratch_scope()
def append_transactions(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Update the dimensions, then append the first valid message of each new transaction.

    Messages that violate a constraint go to the table returned by `get_feed_quarantine`. A card or
    merchant that could not be added to its dimension results in a null foreign key.
    """
    jobs = [merge_merchants, upsert_customers, extend_calendar, _quarantine_messages]
    run_concurrently(warehouse.spark, lambda job: job(warehouse, feed), jobs)

    table = warehouse.table("transactions")
    existing_df = table.read()
    valid_df = _get_valid_messages(
        split_time(feed),
        _TRANSACTION_SPEC_WITHOUT_IDS,
        [*CUSTOMERS.keys, *MERCHANTS.keys],
    )
    deduplicated_df = stage(keep_first(valid_df, ["transaction_id"], ["feed_no"]))
    facts_df = attach_ids(
        anti_join_history(deduplicated_df, existing_df, "transaction_id"),
        CUSTOMERS.lowest_ids(warehouse.table("customer").read()),
        MERCHANTS.lowest_ids(warehouse.table("merchant").read()),
    )
    return table.append(_cast_to_match(facts_df, existing_df))


@scratch_scope()
def apply_corrections(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Update existing transactions with their latest valid amount and latest valid fraud flag."""
    table = warehouse.table("transactions")
    corrections_df = stage(
        feed.groupBy("trans_num").agg(
            _last_valid(feed, "amt").alias("sent_amt"),
            _last_valid(feed, "is_fraud").alias("sent_flag"),
        )
    )
    updates_df = (
        lookup(
            table.read(), corrections_df, {"transaction_id": "trans_num"}, how="inner"
        )
        .where("sent_amt != amt OR sent_flag != is_fraud")
        .withColumn("amt", coalesce("sent_amt", "amt"))
        .withColumn("is_fraud", coalesce("sent_flag", "is_fraud"))
    )
    return table.upsert(updates_df.drop("sent_amt", "sent_flag"))


def get_feed_quarantine(warehouse: Warehouse, feed: DataFrame) -> Table:
    """Return the quarantine table: one row per rejected message, with the reason in `fault`."""
    schema = f"{feed.schema.toDDL()}, fault string"
    return Table(
        warehouse.spark, f"{warehouse.path}/quarantine/feed", ("feed_no",), schema
    )


def _quarantine_messages(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    messages_df = split_time(feed.withColumn("message", struct("*")))
    aligned_df = constraints.align_columns(
        messages_df, _TRANSACTION_SPEC_WITHOUT_IDS, ["message"]
    )
    invalid_df = constraints.flag_invalid_values(
        aligned_df, _TRANSACTION_SPEC_WITHOUT_IDS
    ).where("fault IS NOT NULL")
    return get_feed_quarantine(warehouse, feed).upsert(
        invalid_df.select("message.*", "fault")
    )


def _get_valid_messages(
    feed: DataFrame, spec: TableSpec, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return messages that satisfy the constraints of `spec`, using its column names and types."""
    flagged_df = constraints.flag_invalid_values(
        constraints.align_columns(feed, spec, ["feed_no", *passthrough_cols]), spec
    )
    return constraints.cast_columns(
        flagged_df.where("fault IS NULL").drop("fault"), spec
    )


def _last_valid(feed: DataFrame, name: str) -> Column:
    value = TRANSACTIONS_TABLE.field(name).converted(dict(feed.dtypes)[name])
    return max_by(value, when(isnotnull(value), col("feed_no")))


def _build_new_members(
    incoming_df: DataFrame, existing_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return members not in `existing_df`, assigning the next surrogate keys in `feed_no` order."""
    id_column = dimension.id_column
    natural_keys = list(dimension.keys.values())
    new_members_df = unmatched(
        incoming_df, existing_df.select(*natural_keys).distinct(), natural_keys
    )
    max_id = existing_df.agg(coalesce(F.max(id_column), lit(0))).first()[0]
    return _cast_to_match(
        with_row_number(new_members_df, ["feed_no"], id_column, max_id + 1), existing_df
    )


def _cast_to_match(df: DataFrame, target_df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *[f"cast({name} AS {dtype}) AS {name}" for name, dtype in target_df.dtypes]
    )
