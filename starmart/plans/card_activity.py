"""Detect patterns in each card's transaction sequence.

The data can be heavily skewed by card, so no job here processes a hot key in a single task.
Rows with a null card number or event time are excluded, and timestamp ties follow input order.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    expr,
    lit,
    struct,
    try_divide,
)

from starmart.functions.columns import all_not_null, alias_columns
from starmart.functions.dates import duration_to_micros, seconds_between, to_micros
from starmart.functions.geo import distance_km, is_valid_coordinate
from starmart.functions.numbers import MONEY_TOTAL_TYPE, to_money, is_finite, sum_money
from starmart.model import ADDRESS_COLUMNS, INPUT_ORDER, EVENT_TIME_COLUMN
from starmart.operators.joins import lookup
from starmart.operators.sessions import sessionize, slot
from starmart.operators.trailing import TrailingSum, with_trailing_sums
from starmart.operators.windows import (
    Lead,
    GroupSum,
    Lag,
    RowNumber,
    Rows,
    RunningMax,
    RunningSum,
    SplitRows,
    apply_window_functions,
    stage_hot_key_split,
)
from starmart.scratch import checkpoint, stage

_TIME_ORDER = (EVENT_TIME_COLUMN, *INPUT_ORDER)
_HOUR = timedelta(hours=1)
_DAY = timedelta(hours=24)


def stage_by_card(cleaned: DataFrame) -> tuple[DataFrame, SplitRows]:
    """Stage all rows and compute a hot-key split by card that the rules below can reuse."""
    observation = Observation()
    card_row_count = count_if(_has_card_and_time()).alias("uses")
    staged_df = stage(cleaned.observe(observation, card_row_count))
    return staged_df, stage_hot_key_split(
        _filter_card_transactions(staged_df), ["cc_num"], observation.get["uses"]
    )


def compute_velocity(cleaned: Rows) -> DataFrame:
    """Compute trailing 1h and 24h card activity, up to and including each transaction's time."""
    amount = coalesce(to_money("amt"), lit(0)).alias("amt")
    velocity_df = with_trailing_sums(
        _filter_card_transactions(cleaned).select(
            "trans_num", "cc_num", EVENT_TIME_COLUMN, amount
        ),
        ["cc_num"],
        EVENT_TIME_COLUMN,
        count_1h=TrailingSum(lit(1), _HOUR),
        count_24h=TrailingSum(lit(1), _DAY),
        amt_24h=TrailingSum(col("amt"), _DAY),
    )
    return velocity_df.drop(EVENT_TIME_COLUMN, "amt").withColumn(
        "amt_24h", col("amt_24h").cast(MONEY_TOTAL_TYPE)
    )


def impossible_travel(
    cleaned: Rows, min_km: float = 100, max_km_per_hour: float = 900
) -> DataFrame:
    """Return transactions too far from the card's previous transaction for the elapsed time."""
    rows = _filter_card_transactions(cleaned).where(
        is_valid_coordinate("merch_lat", "merch_long")
    )
    lagged_df = apply_window_functions(
        rows.select("trans_num", "cc_num", "merch_lat", "merch_long", *_TIME_ORDER),
        ["cc_num"],
        _TIME_ORDER,
        previous=Lag("trans_num", EVENT_TIME_COLUMN, "merch_lat", "merch_long"),
    )
    distance = distance_km(
        "previous.merch_lat", "previous.merch_long", "merch_lat", "merch_long"
    )
    return lagged_df.select(
        "trans_num",
        "cc_num",
        col("previous.trans_num").alias("previous_trans_num"),
        distance.alias("distance_km"),
        _gap_seconds(),
    ).where(
        f"distance_km >= {min_km} AND distance_km * 3600 > {max_km_per_hour} * gap_seconds"
    )


def repeat_charges(
    cleaned: Rows, within: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return charges made at most `within` after one with the same card, merchant and amount."""
    rows = _filter_card_transactions(cleaned).where(
        expr("merchant IS NOT NULL AND amt > 0") & is_finite("amt")
    )
    lagged_df = apply_window_functions(
        rows.select("trans_num", "cc_num", "merchant", "amt", *_TIME_ORDER),
        ["cc_num"],
        ["amt", "merchant", *_TIME_ORDER],
        previous=Lag("trans_num", "merchant", "amt", EVENT_TIME_COLUMN),
    )
    previous_trans_num = col("previous.trans_num").alias("previous_trans_num")
    return (
        lagged_df.where("previous.amt = amt AND previous.merchant = merchant")
        .select(
            "trans_num", "cc_num", "merchant", "amt", previous_trans_num, _gap_seconds()
        )
        .where(col("gap_seconds") <= within.total_seconds())
    )


def build_address_history(cleaned: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history per card. Each version is valid until the next starts."""
    lagged_df = apply_window_functions(
        _filter_card_transactions(cleaned).select(
            "cc_num", *ADDRESS_COLUMNS, *_TIME_ORDER
        ),
        ["cc_num"],
        _TIME_ORDER,
        previous=Lag(*ADDRESS_COLUMNS),
        position=RowNumber(),
        card_rows=GroupSum(lit(1)),
    )
    changes_df = lagged_df.where(~equal_null("previous", struct(*ADDRESS_COLUMNS)))
    versions_df = apply_window_functions(
        changes_df.drop("previous", *INPUT_ORDER),
        ["cc_num"],
        ["position"],
        version_no=RowNumber(),
        successor=Lead(EVENT_TIME_COLUMN, "position"),
    )
    return versions_df.selectExpr(
        "cc_num",
        "version_no",
        *ADDRESS_COLUMNS,
        f"{EVENT_TIME_COLUMN} AS valid_from",
        f"successor.{EVENT_TIME_COLUMN} AS valid_to",
        "coalesce(successor.position, card_rows + 1) - position AS transactions",
    )


def fraud_episodes(cleaned: DataFrame, gap: timedelta = _DAY) -> DataFrame:
    """Sessionize each card's fraudulent transactions into episodes separated by more than `gap`."""
    fraud_df = stage(
        cleaned.where("is_fraud = 1").select(
            "cc_num", EVENT_TIME_COLUMN, "merchant", "amt"
        )
    )
    return (
        with_episode_numbers(fraud_df, gap)
        .groupBy("cc_num", "episode_no")
        .agg(
            *_time_range_aggs(),
            count("*").alias("transactions"),
            count_distinct("merchant").alias("merchants"),
            sum_money(to_money("amt")).alias("fraud_amt"),
        )
    )


def with_episode_numbers(fraud_df: DataFrame, gap: timedelta = _DAY) -> DataFrame:
    """Add a 1-based `episode_no` per card to `fraud_df`, which should already be materialized."""
    bucketed_df = _filter_card_transactions(fraud_df).withColumn(
        "slot", slot(EVENT_TIME_COLUMN, gap)
    )
    bucket_ranges_df = bucketed_df.groupBy("cc_num", "slot").agg(*_time_range_aggs())
    sessions_df = sessionize(bucket_ranges_df, ["cc_num"], gap, "episode_no").drop(
        "first_time", "last_time"
    )
    return lookup(bucketed_df, sessions_df, ["cc_num", "slot"]).drop("slot")


def common_purchase_points(
    cleaned: DataFrame, lookback: timedelta = timedelta(days=30), min_victims: int = 2
) -> DataFrame:
    """Find merchants where several cards were used legitimately shortly before their first fraud."""
    df = checkpoint(
        _filter_card_transactions(cleaned).select(
            "cc_num", "merchant", "is_fraud", EVENT_TIME_COLUMN
        )
    )
    first_fraud_df = stage(
        df.where("is_fraud = 1")
        .groupBy("cc_num")
        .agg(F.min(EVENT_TIME_COLUMN).alias("onset"))
    )
    micros_until_fraud = to_micros("onset") - to_micros(EVENT_TIME_COLUMN)
    metrics = {"cards": count("*"), "victim_cards": count_if("is_victim")}
    return (
        lookup(
            df.where("is_fraud = 0 AND merchant IS NOT NULL"),
            first_fraud_df,
            ["cc_num"],
        )
        .groupBy("merchant", "cc_num")
        .agg(
            bool_or(micros_until_fraud.between(1, duration_to_micros(lookback))).alias(
                "is_victim"
            )
        )
        .groupBy("merchant")
        .agg(*alias_columns(metrics))
        .where(col("victim_cards") >= min_victims)
        .withColumn("victim_share", try_divide("victim_cards", "cards"))
    )


def find_charges_after_fraud(
    charges_df: DataFrame, fraud_df: DataFrame, within: timedelta = _DAY
) -> DataFrame:
    """Find charges made strictly after, and at most `within` after, a fraud on the same card.

    Each fraud emits a window start and end event, and each charge takes the running count of open
    windows. This sweep-line approach avoids a range join between charges and frauds.
    """
    event_micros = to_micros(EVENT_TIME_COLUMN).alias("at")
    charge_events_df = charges_df.select(
        "cc_num", event_micros, lit(0).alias("step"), "trans_num", EVENT_TIME_COLUMN
    )
    boundary_events_df = fraud_df.select(
        "cc_num", event_micros, EVENT_TIME_COLUMN, "trans_num"
    ).selectExpr(
        "cc_num",
        "trans_num",
        f"stack(2, at, 1, {EVENT_TIME_COLUMN}, at + {duration_to_micros(within)}, -1, NULL) AS (at, step, fraud_time)",
    )
    events_df = charge_events_df.unionByName(
        boundary_events_df, allowMissingColumns=True
    )
    cumulative_df = apply_window_functions(
        events_df.withColumn("is_fraud", col("step") != 0),
        ["cc_num"],
        ["at", "is_fraud", "trans_num"],
        earlier_frauds=RunningSum("step"),
        last_fraud_time=RunningMax("fraud_time"),
    )
    return cumulative_df.where("NOT is_fraud AND earlier_frauds > 0").select(
        "trans_num", "cc_num", EVENT_TIME_COLUMN, "earlier_frauds", "last_fraud_time"
    )


def _filter_card_transactions(cleaned: Rows) -> Rows:
    return cleaned.where(_has_card_and_time())


def _has_card_and_time() -> Column:
    return all_not_null("cc_num", EVENT_TIME_COLUMN)


def _time_range_aggs() -> list[Column]:
    return [
        F.min(EVENT_TIME_COLUMN).alias("first_time"),
        F.max(EVENT_TIME_COLUMN).alias("last_time"),
    ]


def _gap_seconds() -> Column:
    return seconds_between(f"previous.{EVENT_TIME_COLUMN}", EVENT_TIME_COLUMN).alias(
        "gap_seconds"
    )
