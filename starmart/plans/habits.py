"""Unsupervised spending baselines, and features measuring a transaction's deviation from them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, hour, log1p, when

from starmart.functions.columns import alias_columns
from starmart.functions.geo import distance_km, is_valid_coordinate
from starmart.functions.numbers import is_finite
from starmart.model import EVENT_TIME_COLUMN
from starmart.operators.joins import lookup

# Features in the output of `Habits.describe`. Amounts and distances are log-scaled.
FEATURE_COLUMNS = ("log_amt", "over_category", "over_card", "hour", "log_km")

# Smoothing prior: a card's own mean gets 50% weight at this many transactions.
_CARD_PRIOR_ROWS = 10


class Habits(NamedTuple):
    """Spending baselines: the mean log amount per category and each card's smoothed offset."""

    categories: DataFrame
    cards: DataFrame

    @classmethod
    def learn(cls, base_features_df: DataFrame, path: str) -> "Habits":
        """Fit baselines on `extract_base_features` output and save both tables in a new directory."""
        categories_df = base_features_df.groupBy("category").agg(
            avg("log_amt").alias("category_level")
        )
        categories_df.write.parquet(f"{path}/categories")
        spark = base_features_df.sparkSession
        residual = col("log_amt") - col("category_level")
        cards_df = (
            lookup(
                base_features_df,
                _read_categories(spark, path),
                ["category"],
                match_nulls=True,
            )
            .groupBy("cc_num")
            .agg(
                (F.sum(residual) / (count(residual) + _CARD_PRIOR_ROWS)).alias(
                    "card_level"
                )
            )
        )
        cards_df.write.parquet(f"{path}/cards")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Habits":
        """Load saved baselines from `path`."""
        cards_df = spark.read.schema("cc_num bigint, card_level double").parquet(
            f"{path}/cards"
        )
        return cls(_read_categories(spark, path), cards_df)

    def describe(self, base_features_df: DataFrame) -> DataFrame:
        """Add the remaining `FEATURE_COLUMNS`. A feature is null where it cannot be computed."""
        joined_df = lookup(
            base_features_df, self.categories, ["category"], match_nulls=True
        )
        return (
            lookup(joined_df, self.cards, ["cc_num"])
            .withColumn("over_category", expr("log_amt - category_level"))
            .withColumn("over_card", expr("over_category - coalesce(card_level, 0)"))
            .drop("category_level", "card_level")
        )


def extract_base_features(
    transactions_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Select `passthrough_cols`, card number, category and the features that need no history."""
    has_valid_coordinates = is_valid_coordinate(
        "home_lat", "home_long"
    ) & is_valid_coordinate("merch_lat", "merch_long")
    km_from_home = distance_km("home_lat", "home_long", "merch_lat", "merch_long")
    features = {
        "log_amt": when(is_finite("amt"), log1p(F.abs("amt"))),
        "hour": hour(EVENT_TIME_COLUMN),
        "log_km": when(has_valid_coordinates, log1p(km_from_home)),
    }
    return transactions_df.select(
        *passthrough_cols, "cc_num", "category", *alias_columns(features)
    )


def _read_categories(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("category string, category_level double").parquet(
        f"{path}/categories"
    )
