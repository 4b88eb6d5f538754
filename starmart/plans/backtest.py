"""Backtest alert rules on labelled history: false positives, detected fraud, preventable losses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from starmart.functions.numbers import to_money, sum_money, total
from starmart.model import INPUT_ORDER, MEASURE_COLUMNS, EVENT_TIME_COLUMN
from starmart.operators.joins import lookup
from starmart.operators.reshape import union_all, with_placeholder_rows
from starmart.operators.windows import SplitRows
from starmart.plans import card_activity
from starmart.scratch import checkpoint, scratch_scope, stage, stage_and_count
from starmart.session import run_concurrently
from starmart.sources.parquet import write_parquet

ANY_RULE = "any_rule"

# Each rule returns the transactions that trigger an alert.
RULES = {
    "card_velocity": lambda df: card_activity.compute_velocity(df).where(
        "count_1h >= 3"
    ),
    "impossible_travel": card_activity.impossible_travel,
    "repeat_charges": card_activity.repeat_charges,
}


@scratch_scope()
def backtest(cleaned: DataFrame, alerts_path: str) -> DataFrame:
    """Write every alert with its label, and return metrics per rule and for all rules combined.

    A fraud episode is detected if any of its transactions triggers an alert. `preventable_amt` is
    the amount lost in the episode after the first such alert.
    """
    required_cols = [
        "trans_num",
        "cc_num",
        "merchant",
        EVENT_TIME_COLUMN,
        *MEASURE_COLUMNS,
        *INPUT_ORDER,
    ]
    staged_df, card_split = card_activity.stage_by_card(cleaned.select(required_cols))
    alerts_df = write_parquet(generate_alerts(staged_df, card_split), alerts_path)
    fraud_df, fraud_count = stage_and_count(
        staged_df.where("is_fraud = 1").select(
            "trans_num", "cc_num", EVENT_TIME_COLUMN, "amt"
        )
    )
    combined_df = union_all(
        [
            alerts_df.withColumn("alert", lit(1)),
            _get_detected_episodes(fraud_df, alerts_df),
        ]
    )
    true_positives = expr("count_if(is_fraud = 1)")
    false_positives = expr("count_if(is_fraud = 0)")
    return checkpoint(
        with_placeholder_rows(combined_df, "rule", [*RULES, ANY_RULE])
        .groupBy("rule")
        .agg(
            total("alert").alias("alerts"),
            true_positives.alias("true_alerts"),
            false_positives.alias("false_alerts"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "alert_precision"
            ),
            try_divide(true_positives, lit(fraud_count)).alias("fraud_recall"),
            count("episode_no").alias("episodes_caught"),
            sum_money("later_amt").alias("preventable_amt"),
        )
    )


def generate_alerts(df: DataFrame, card_split: SplitRows | None = None) -> DataFrame:
    """Return one labelled row per `rule` and flagged transaction. Rules run without the label.

    Pass `card_split`, the same rows split by card, to avoid recomputing the split for each rule.
    """
    unlabelled_rows = (card_split or df).drop("is_fraud")

    def apply_rule(name: str) -> DataFrame:
        return RULES[name](unlabelled_rows).select("trans_num", lit(name).alias("rule"))

    alerts_df = union_all(run_concurrently(df.sparkSession, apply_rule, RULES))
    triggered_rules_df = alerts_df.groupBy("trans_num").agg(
        collect_set("rule").alias("rules")
    )
    rule = explode(array_append("rules", ANY_RULE)).alias("rule")
    flagged_df = lookup(
        df, triggered_rules_df, ["trans_num"], how="inner", match_nulls=True
    )
    return flagged_df.select(rule, "trans_num", "cc_num", EVENT_TIME_COLUMN, "is_fraud")


def _get_detected_episodes(fraud_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Return one row per rule and detected episode, with the amount lost after its first alert."""
    episode_keys = ["cc_num", "episode_no"]
    numbered_df = stage(card_activity.with_episode_numbers(fraud_df))
    true_positives_df = alerts_df.where("is_fraud = 1").select("trans_num", "rule")
    first_alerts_df = (
        lookup(
            numbered_df, true_positives_df, ["trans_num"], how="inner", match_nulls=True
        )
        .groupBy("rule", *episode_keys)
        .agg(F.min(EVENT_TIME_COLUMN).alias("first_alert"))
    )
    post_alert_amount = when(
        col(EVENT_TIME_COLUMN) > col("first_alert"), to_money("amt")
    )
    detected_df = lookup(numbered_df, first_alerts_df, episode_keys, how="inner")
    return detected_df.groupBy("rule", *episode_keys).agg(
        F.sum(post_alert_amount).alias("later_amt")
    )
