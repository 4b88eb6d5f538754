"""Small pre-aggregated tables that serve queries without rescanning the transactions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.functions.columns import all_not_null
from starmart.functions.numbers import to_money, sum_money
from starmart.model import EVENT_TIME_COLUMN, StarSchema
from starmart.operators.joins import anti_join_history
from starmart.operators.ordering import keep_first, range_bucket
from starmart.operators.sketches import distinct_estimate, distinct_sketch
from starmart.plans.reports import grain_label
from starmart.plans.star import with_dimensions
from starmart.scratch import scratch_scope, stage
from starmart.sources.parquet import write_parquet
from starmart.sources.tables import list_commits, atomic_commit

_SUMMARY_SCHEMA = (
    "month_start date, category string,"
    " transactions bigint, fraud_transactions bigint, total_amt decimal(30,2)"
)


@dataclass(frozen=True)
class MonthlySummary:
    """Totals by month and category, seeded from a fixed star schema and updated from feed batches.

    Each batch commits the updated totals atomically with the transactions it counted. This makes
    updates idempotent: replaying all or part of a batch does not double count.
    """

    star: StarSchema
    path: str

    @classmethod
    def open(cls, star: StarSchema, path: str) -> "MonthlySummary":
        """Return the summary at `path`, initializing it from `star` if it does not exist."""
        spark = star.transactions.sparkSession
        if not list_commits(spark, path):
            enriched = with_dimensions(
                star.transactions, star, date=["full_date"], merchant=["category"]
            )
            with atomic_commit(spark, path, "star") as staging_path:
                _aggregate_summary(_to_summary_rows(enriched)).write.parquet(
                    f"{staging_path}/totals"
                )
        return cls(star, path)

    def read(self) -> DataFrame:
        """Read the totals from the latest commit."""
        spark = self.star.transactions.sparkSession
        latest_commit = list_commits(spark, self.path)[-1]
        return spark.read.schema(_SUMMARY_SCHEMA).parquet(
            f"{latest_commit.path}/totals"
        )

    @scratch_scope()
    def fold(self, feed: DataFrame, num_batches: int = 1) -> None:
        """Add each new transaction's first message to its event month, including late arrivals.

        Existing keys are scanned once. New transactions are then committed in `num_batches`
        batches in arrival order, and each batch reads only its own rows and the latest totals.
        """
        spark = feed.sparkSession
        messages = feed.where("trans_num IS NOT NULL").select(
            "feed_no",
            "trans_num",
            col(EVENT_TIME_COLUMN).cast("date").alias("full_date"),
            "category",
            (col("is_fraud") == 1).alias("is_fraud"),
            to_money("amt").alias("amt"),
        )
        deduplicated = stage(keep_first(messages, ["trans_num"], ["feed_no"]))
        processed_paths = [
            f"{c.path}/counted"
            for c in list_commits(spark, self.path)
            if c.label == "batch"
        ]
        processed_keys = spark.read.schema("trans_num string").parquet(*processed_paths)
        existing_keys = processed_keys.union(
            self.star.transactions.select("transaction_id")
        )
        new_transactions = stage(
            anti_join_history(deduplicated, existing_keys, "trans_num")
        )
        bucket = range_bucket(new_transactions, "feed_no", num_batches)
        for batch_index in range(num_batches):
            batch = new_transactions.where(bucket == batch_index)
            with atomic_commit(spark, self.path, "batch") as staging_path:
                batch.write.parquet(f"{staging_path}/counted")
                _aggregate_summary(
                    self.read().unionByName(_to_summary_rows(batch))
                ).write.parquet(f"{staging_path}/totals")


def store_customer_sketches(star: StarSchema, path: str) -> DataFrame:
    """Write a fixed-size distinct-count sketch of active customers per category and month."""
    enriched = with_dimensions(
        star.transactions, star, date=["year", "month"], merchant=["category"]
    )
    sketches = (
        enriched.where(all_not_null("customer_id", "year", "category"))
        .groupBy("category", col("year").cast("int"), col("month").cast("int"))
        .agg(
            count("*").alias("transactions"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )
    return write_parquet(sketches, path)


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category by month, year and all time, from the sketches."""
    grouping_sets = [["category", "year", "month"], ["category", "year"], ["category"]]
    return (
        sketches.groupingSets(grouping_sets, "category", "year", "month")
        .agg(
            grain_label(month=0b000, year=0b001, all=0b011),
            F.sum("transactions").alias("transactions"),
            distinct_estimate("customers").alias("customers_estimate"),
        )
        .select(
            "grain", "category", "year", "month", "transactions", "customers_estimate"
        )
    )


def _to_summary_rows(transactions: DataFrame) -> DataFrame:
    return transactions.selectExpr(
        "trunc(full_date, 'month') AS month_start",
        "category",
        "1 AS transactions",
        "IF(is_fraud, 1, 0) AS fraud_transactions",
        "amt AS total_amt",
    )


def _aggregate_summary(summary_rows: DataFrame) -> DataFrame:
    return summary_rows.groupBy("month_start", "category").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("fraud_transactions").alias("fraud_transactions"),
        sum_money("total_amt").alias("total_amt"),
    )
