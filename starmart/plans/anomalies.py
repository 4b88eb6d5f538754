"""Unsupervised anomaly scoring of transactions to detect unreported fraud."""

import math
from collections.abc import Iterable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from starmart.functions.columns import all_not_null, alias_columns
from starmart.model import EVENT_TIME_COLUMN
from starmart.operators.reshape import unpivot_columns
from starmart.operators.trailing import TrailingSum, with_trailing_sums
from starmart.plans.habits import Habits, extract_base_features
from starmart.scratch import checkpoint, stage

_RECENT_WINDOW = timedelta(hours=24)


class _Histogram(NamedTuple):
    """Equal-width bins for a feature. Out-of-range values are clamped to the first or last bin."""

    trait: str
    start: float
    width: float
    bins: int

    def bin(self) -> Column:
        index = floor((col(self.trait) - self.start) / self.width)
        clamped = least(greatest(index, lit(0)), lit(self.bins - 1))
        return when(isnotnull(self.trait), clamped.cast("int"))


# Small amounts and short distances do not indicate fraud, so they fall into the first bin.
_HISTOGRAMS = {
    "amount": _Histogram("over_card", start=0, width=0.5, bins=17),
    "hour": _Histogram("hour", start=0, width=1, bins=24),
    "distance": _Histogram("log_km", start=3, width=0.5, bins=14),
}


def score_anomalies(
    history: DataFrame, df: DataFrame, path: str, *keep_cols: str
) -> DataFrame:
    """Score `df` against a behavioural baseline learned from `history` and saved at `path`.

    Each transaction gets a surprise score for its amount (given its category and card), hour and
    distance from home: the log2 ratio of the most common bin's count to its own bin's count in the
    history. Fraud occurs in bursts, so the card's mean surprise over the last 24 hours also counts.
    `anomaly_score` is the sum of the four scores, and `main_reason` names the largest.
    """
    history_features = stage(extract_base_features(history))
    baseline = Habits.learn(history_features, path)
    score_exprs = _fit_surprise_scores(baseline.describe(history_features))
    features = baseline.describe(
        extract_base_features(df, *keep_cols, EVENT_TIME_COLUMN)
    )
    scored = _with_recent_surprise(
        features.select(
            *keep_cols, "cc_num", EVENT_TIME_COLUMN, *alias_columns(score_exprs)
        )
    )

    reasons = [*_HISTOGRAMS, "recent"]
    structs = ", ".join(
        f"struct({name}_surprise AS bits, '{name}' AS name)" for name in reasons
    )
    return scored.withColumn("anomaly_score", _sum_surprise_scores(reasons)).withColumn(
        "main_reason", expr(f"IF(anomaly_score > 0, greatest({structs}).name, NULL)")
    )


def _fit_surprise_scores(features: DataFrame) -> dict[str, Column]:
    bins = {name: histogram.bin() for name, histogram in _HISTOGRAMS.items()}
    binned = unpivot_columns(features.select(*alias_columns(bins)), list(bins), "int")
    # Safe to collect: there are only a few dozen bins in total.
    count_rows = binned.groupBy("column_name", "value").count().collect()
    counts = {(name, index): count for name, index, count in count_rows}

    score_exprs = {}
    for name, histogram in _HISTOGRAMS.items():
        smoothed = [counts.get((name, index), 0) + 1 for index in range(histogram.bins)]
        bin_scores = lit([math.log2(max(smoothed) / count) for count in smoothed])
        score_exprs[f"{name}_surprise"] = coalesce(
            get(bin_scores, bins[name]), lit(0.0)
        )
    return score_exprs


def _with_recent_surprise(scored: DataFrame) -> DataFrame:
    """Add `recent_surprise`, the card's mean surprise score over the trailing window.

    The current row counts as zero in the mean, so a single other transaction gets half the weight.
    """
    # Cast to decimal so that differences of running sums are exact.
    scored = checkpoint(
        scored.withColumn("own", _sum_surprise_scores(_HISTOGRAMS).cast("decimal(8,4)"))
    )
    has_card_and_time = all_not_null("cc_num", EVENT_TIME_COLUMN)
    windowed = with_trailing_sums(
        scored.where(has_card_and_time),
        ["cc_num"],
        EVENT_TIME_COLUMN,
        bits=TrailingSum(col("own"), _RECENT_WINDOW),
        uses=TrailingSum(lit(1), _RECENT_WINDOW),
    )
    return (
        windowed.unionByName(scored.where(~has_card_and_time), allowMissingColumns=True)
        .withColumn("recent_surprise", expr("coalesce(double(bits - own) / uses, 0)"))
        .drop("own", "bits", "uses")
    )


def _sum_surprise_scores(reasons: Iterable[str]) -> Column:
    return expr(" + ".join(f"{name}_surprise" for name in reasons))
