"""Data quality checks on the raw transactions used to build the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    isnull,
    lit,
    min_by,
    struct,
    try_subtract,
    when,
)

from starmart.functions.columns import alias_columns, concat_matching_names, quoted
from starmart.functions.dates import to_micros
from starmart.functions.geo import is_latitude, is_longitude
from starmart.functions.numbers import is_finite, total
from starmart.model import (
    CUSTOMERS,
    CARDHOLDER_COLUMNS,
    INPUT_ORDER,
    EVENT_TIME_COLUMN,
    TRANSACTION_COLUMNS,
)
from starmart.operators.joins import lookup, unmatched
from starmart.operators.ordering import get_dropped_duplicates
from starmart.operators.reshape import nan_to_null, select_columns, union_all
from starmart.plans.star import with_customer


def summarize_raw_data(raw_df: DataFrame) -> DataFrame:
    """Return a one-row summary of raw data size, missing values and post-deduplication metrics."""
    columns = [name for name in raw_df.columns if name not in INPUT_ORDER]
    null_count = expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))
    transactions = (
        nan_to_null(raw_df)
        .select(
            "trans_num",
            "cc_num",
            EVENT_TIME_COLUMN,
            *INPUT_ORDER,
            null_count.alias("missing"),
        )
        .groupBy("trans_num")
        .agg(
            count("*").alias("copies"),
            F.sum("missing").alias("missing"),
            min_by(struct("cc_num", EVENT_TIME_COLUMN), struct(*INPUT_ORDER)).alias(
                "kept"
            ),
        )
    )
    metrics = {
        "total_rows": total("copies"),
        "total_columns": lit(len(columns)),
        "missing_values": total("missing"),
        "cleaned_rows": count("*"),
        "duplicate_transactions": total("copies") - count("*"),
        "distinct_cards": count_distinct("kept.cc_num"),
        "first_time": F.min(f"kept.{EVENT_TIME_COLUMN}"),
        "last_time": F.max(f"kept.{EVENT_TIME_COLUMN}"),
    }
    return transactions.agg(*alias_columns(metrics))


def find_duplicate_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return each dropped duplicate with the `kept` row and their `differing_columns`."""
    df = nan_to_null(select_columns(raw_df, [*TRANSACTION_COLUMNS, *INPUT_ORDER]))
    diff_flags = {
        name: expr(f"NOT (`{name}` <=> kept.`{name}`)") for name in TRANSACTION_COLUMNS
    }
    duplicates = get_dropped_duplicates(df, ["trans_num"], INPUT_ORDER)
    return duplicates.withColumn("differing_columns", concat_matching_names(diff_flags))


def find_cardholder_conflicts(cleaned_df: DataFrame) -> DataFrame:
    """Find transactions whose cardholder details (_x) differ from the customer dimension (_y)."""
    match_condition = " AND ".join(
        f"{name}_x <=> {name}_y" for name in CARDHOLDER_COLUMNS
    )
    return with_customer(cleaned_df).where(f"NOT ({match_condition})")


def find_invalid_values(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per transaction and column that fails validation. Missing values pass."""
    violations = array(
        *[when(~rule, name) for name, rule in _get_validity_rules().items()]
    )
    return (
        nan_to_null(cleaned_df)
        .select("trans_num", explode(violations).alias("column_name"))
        .where("column_name IS NOT NULL")
    )


def clock_offsets(cleaned_df: DataFrame) -> DataFrame:
    """Group each source file's rows by how many hours `unix_time` is ahead of the event time.

    The star schema uses only the timezone-naive event time. Multiple offsets in one file indicate
    mixed time zones or clock skew. The offset is null when it cannot be computed.
    """
    offset_seconds = try_subtract(
        "unix_time", floor(to_micros(EVENT_TIME_COLUMN) / 1e6)
    )
    offset_hours = floor(offset_seconds / 3600 + 0.5).alias("offset_hours")
    return cleaned_df.groupBy("_source", offset_hours).agg(
        count("*").alias("transactions"),
        F.min(EVENT_TIME_COLUMN).alias("first_time"),
        F.max(EVENT_TIME_COLUMN).alias("last_time"),
    )


def customer_id_crosswalk(cleaned_df: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Map the ID that a rebuild would assign each card to its IDs in the existing dimension."""
    rebuilt = (
        CUSTOMERS.keys_only()
        .build(cleaned_df, INPUT_ORDER)
        .toDF("rebuilt_id", "cc_num")
    )
    existing = customer_dim.selectExpr("cc_num", "bigint(customer_id) AS warehouse_id")
    # Use a left join plus an anti join, because Spark cannot split hot keys in a full outer join.
    new_cards = unmatched(rebuilt, existing.select("cc_num").distinct(), ["cc_num"])
    crosswalk = union_all([lookup(existing, rebuilt, ["cc_num"]), new_cards])
    status = (
        when(isnull("rebuilt_id"), "only_warehouse")
        .when(isnull("warehouse_id"), "only_rebuilt")
        .when(col("warehouse_id") == col("rebuilt_id"), "same_id")
        .otherwise("renumbered")
    )
    return crosswalk.withColumn("status", status)


def _get_validity_rules() -> dict[str, Column]:
    return {
        "gender": col("gender").isin("F", "M"),
        "state": col("state").rlike(r"\A[A-Z]{2}\z"),
        "zip": col("zip").between(0, 99999),
        "is_fraud": col("is_fraud").isin(0, 1),
        "amt": is_finite("amt"),
        "merch_lat": is_latitude("merch_lat"),
        "home_lat": is_latitude("home_lat"),
        "merch_long": is_longitude("merch_long"),
        "home_long": is_longitude("home_long"),
        "dob": col("dob") <= col(EVENT_TIME_COLUMN).cast("date"),
    }
