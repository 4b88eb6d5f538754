"""Streaming queries that replay the stored feed or CSV lines to completion in micro-batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from starmart.operators.ordering import range_bucket
from starmart.queries.dataset import Dataset
from starmart.scratch import scratch_folder
from starmart.streaming import alerts
from starmart.streaming.csv_ingest import CsvIngestJob
from starmart.streaming.feed import (
    FEED_SCHEMA,
    FeedDeduplicationJob,
    QualityMonitorJob,
    StarLoadJob,
)
from starmart.streaming.replay import replay

_FEED_BATCHES = 3


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive and return the log of accepted and rejected lines."""
    lines_df = Dataset(spark, data_dir).table("txn_csv_lines")
    file_batch_id = pmod(F.hash("file_name"), lit(_FEED_BATCHES))
    return replay(
        CsvIngestJob(spark, scratch_folder(spark, "stream")), lines_df, file_batch_id
    )


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first message per transaction."""
    return replay(
        FeedDeduplicationJob(spark, scratch_folder(spark, "stream")),
        *_read_batched_feed(spark, data_dir)
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new feed transactions as facts, quarantining rows with unknown dimension members."""
    star = Dataset(spark, data_dir).warehouse("customer", "merchant")
    return replay(
        StarLoadJob(star, scratch_folder(spark, "stream")),
        *_read_batched_feed(spark, data_dir)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's redeliveries, resends, missing values and late arrivals per day."""
    return replay(
        QualityMonitorJob(spark, scratch_folder(spark, "stream")),
        *_read_batched_feed(spark, data_dir)
    )


def stream_hourly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly spend and fraud per category with a one-day watermark."""
    return _replay_alerts(alerts.HourlyFraudJob, spark, data_dir)


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on cards used at least three times within a one-hour sliding window."""
    return _replay_alerts(alerts.CardBurstsJob, spark, data_dir)


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's transactions with a 30-minute inactivity gap."""
    return _replay_alerts(alerts.CardSessionsJob, spark, data_dir)


def stream_charges_after_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on charges made within one day after a fraudulent transaction on the same card."""
    return _replay_alerts(alerts.ChargesAfterFraudJob, spark, data_dir)


def _read_batched_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    feed_df = spark.read.schema(FEED_SCHEMA).parquet(
        Dataset(spark, data_dir).path("txn_feed")
    )
    return feed_df, range_bucket(feed_df, "feed_no", _FEED_BATCHES)


def _replay_alerts(
    kind: type[alerts.AlertJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return replay(
        kind(spark, scratch_folder(spark, "stream")),
        *_read_batched_feed(spark, data_dir)
    )
