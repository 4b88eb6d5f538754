"""Streaming aggregates and alerts based on event time.

Each job quarantines messages that arrive outside the lateness threshold or lack a transaction
number, and deduplicates the rest to the first message per transaction. Every micro-batch then
updates the stored results it affects, so they are always current and include open windows and
sessions. State is never evicted, so no accepted row is dropped as late. Tables are partitioned by
day, and a batch reads only the partitions it needs.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, when
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import from_micros, duration_to_micros, to_micros
from starmart.functions.numbers import to_money, sum_money
from starmart.model import EVENT_TIME_COLUMN
from starmart.operators.joins import lookup, matched
from starmart.operators.sessions import sessionize, slot
from starmart.plans.card_activity import find_charges_after_fraud
from starmart.scratch import scratch_folder
from starmart.sources.parquet import write_once
from starmart.sources.tables import Table
from starmart.streaming.arrivals import count_arrivals, first_arrivals
from starmart.streaming.feed import FEED_SCHEMA
from starmart.streaming.jobs import StreamJob

# Maximum allowed difference between a message's arrival time and event time, in either direction.
MAX_LATENESS = timedelta(hours=24)

_ADMITTED_SCHEMA = (
    f"feed_no bigint, trans_num string, cc_num bigint, category string, {EVENT_TIME_COLUMN} timestamp_ntz,"
    " amt decimal(20,2), is_fraud boolean"
)
_COUNTS = ("transactions", "fraud_transactions")
_LAST_DAY = 2**31


class AlertJob(StreamJob):
    """Base class for alert jobs, providing message validation and deduplication."""

    @property
    def admitted(self) -> Table:
        """The first valid message of each transaction."""
        return self.table("admitted", _ADMITTED_SCHEMA, by_day_of=EVENT_TIME_COLUMN)

    @property
    def set_aside(self) -> Table:
        """Quarantined messages, with a `reason` of "untimely" or "unnumbered"."""
        return self.table("set_aside", f"{FEED_SCHEMA}, reason string")

    @property
    @abstractmethod
    def results(self) -> Table:
        """The results table maintained by `fold`."""

    @abstractmethod
    def fold(self, batch: DataFrame, days: set[int], batch_id: int) -> None:
        """Update the results with newly accepted rows, whose day partitions are `days`."""

    def start(self, stream: DataFrame) -> list[StreamingQuery]:
        on_time = F.abs(
            to_micros("received_at") - to_micros(EVENT_TIME_COLUMN)
        ) <= duration_to_micros(MAX_LATENESS)
        reason = when(on_time, when(isnull("trans_num"), "unnumbered")).otherwise(
            "untimely"
        )
        flagged_df = stream.withColumn("reason", reason)
        valid_df = flagged_df.where("reason IS NULL").select(
            *["feed_no", "trans_num", "cc_num", "category", EVENT_TIME_COLUMN],
            to_money("amt").alias("amt"),
            expr("is_fraud <=> 1 AS is_fraud"),
        )
        return [
            self.run(
                "admit",
                count_arrivals(valid_df, "trans_num"),
                self._admit,
                first_arrivals,
            ),
            self.run(
                "set_aside",
                flagged_df.where("reason IS NOT NULL"),
                self.set_aside.append,
            ),
        ]

    def result(self) -> DataFrame:
        return self.results.read()

    def _admit(self, deduped_df: DataFrame, batch_id: int) -> None:
        # Stateful queries run without adaptive query execution (AQE). Staging the rows first lets
        # the append use AQE, which scales the number of files per day to the data volume.
        path = f"{scratch_folder(self.spark, 'batch')}/rows"
        batch = self.admitted.append(
            write_once(self.spark, path, lambda: deduped_df), batch_id
        )
        if days := batch.selectExpr(self.admitted.partition).distinct().collect():
            self.fold(batch, {day for (day,) in days}, batch_id)


class HourlyFraudJob(AlertJob):
    """Aggregate spend and fraud by hour and category, merging each batch into the stored totals."""

    @property
    def results(self) -> Table:
        return self.table(
            "hours",
            "hour_start timestamp_ntz, category string,"
            " transactions bigint, fraud_transactions bigint, total_amt decimal(30,2)",
            by_day_of="hour_start",
        )

    def fold(self, batch: DataFrame, days: set[int], batch_id: int) -> None:
        hour = from_micros(slot(EVENT_TIME_COLUMN, timedelta(hours=1))).alias(
            "hour_start"
        )
        increments = batch.select(
            hour, "category", *_initial_counts(), col("amt").alias("total_amt")
        )
        hourly_totals = (
            increments.unionByName(self.results.read(days, before=batch_id))
            .groupBy("hour_start", "category")
            .agg(*_count_aggs(), sum_money("total_amt").alias("total_amt"))
        )
        self.results.replace(hourly_totals, batch_id)


class CardBurstsJob(AlertJob):
    """Detect transaction bursts per card in one-hour windows that slide every 15 minutes.

    Most windows never reach the threshold, so only bursts are stored. Each batch recomputes its
    affected windows from the accepted rows.
    """

    WINDOW, SLIDE, MIN_TRANSACTIONS = timedelta(minutes=60), timedelta(minutes=15), 3

    @property
    def results(self) -> Table:
        return self.table(
            "bursts",
            "cc_num bigint, window_start timestamp_ntz,"
            " transactions bigint, fraud_transactions bigint",
            key=("cc_num", "window_start"),
            by_day_of="window_start",
        )

    def fold(self, batch: DataFrame, days: set[int], batch_id: int) -> None:
        card_history = _filter_to_batch_cards(
            batch, self.admitted.read(_shift_days(days, -1, 0, 1))
        )
        windows = (
            self._in_windows(card_history)
            .groupBy(*self.results.key)
            .agg(*_count_aggs())
        )
        affected_windows = self._in_windows(batch).select(*self.results.key).distinct()
        bursts = windows.where(col("transactions") >= self.MIN_TRANSACTIONS)
        self.results.upsert(
            matched(bursts, affected_windows, self.results.key), batch_id
        )

    def _in_windows(self, df: DataFrame) -> DataFrame:
        latest_start = from_micros(slot(EVENT_TIME_COLUMN, self.SLIDE))
        starts = [
            latest_start - step * self.SLIDE
            for step in range(self.WINDOW // self.SLIDE)
        ]
        return df.select(
            "cc_num", explode(array(*starts)).alias("window_start"), *_initial_counts()
        )


class CardSessionsJob(AlertJob):
    """Sessionize each card's transactions with a 30-minute inactivity gap.

    Spark's session windows emit a session only after the watermark closes it, two days later.
    Instead, each batch merges its rows with the stored sessions they may affect.
    """

    GAP = timedelta(minutes=30)

    @property
    def results(self) -> Table:
        # `last_day` is in the key so a session crossing midnight is deleted from its old partition.
        return self.table(
            "sessions",
            "cc_num bigint, first_time timestamp_ntz, last_time timestamp_ntz,"
            " transactions bigint, total_amt decimal(30,2), last_day date",
            key=("cc_num", "first_time", "last_day"),
            by_day_of="last_day",
        )

    def result(self) -> DataFrame:
        return self.results.read().drop("last_day")

    def fold(self, batch: DataFrame, days: set[int], batch_id: int) -> None:
        batch = batch.where("cc_num IS NOT NULL")
        recent = self.results.read(range(min(days) - 1, _LAST_DAY), before=batch_id)
        cutoffs = batch.groupBy("cc_num").agg(
            (F.min(EVENT_TIME_COLUMN) - self.GAP).alias("since")
        )
        affected = lookup(recent, cutoffs, ["cc_num"], how="inner").where(
            "last_time >= since"
        )
        spans = self._slots(batch).unionByName(affected.drop("last_day", "since"))
        sessions = _merge_spans(sessionize(spans, ["cc_num"], self.GAP, "span"))
        updates = sessions.withColumn("last_day", col("last_time").cast("date"))
        self.results.upsert(updates, batch_id, withdrawn=affected.drop("since"))

    def _slots(self, batch: DataFrame) -> DataFrame:
        event_spans = batch.selectExpr(
            "cc_num",
            f"{EVENT_TIME_COLUMN} AS first_time",
            f"{EVENT_TIME_COLUMN} AS last_time",
            "1 AS transactions",
            "amt AS total_amt",
        )
        return _merge_spans(
            event_spans.withColumn("span", slot("first_time", self.GAP))
        )


class ChargesAfterFraudJob(AlertJob):
    """Flag charges made within a day after fraud on the same card, regardless of arrival order.

    A stream-stream join would emit every charge-fraud pair. Instead, each batch recomputes the
    counts for its own rows and for previously received charges on cards with newly reported fraud.
    """

    @property
    def results(self) -> Table:
        return self.table(
            "alerts",
            f"trans_num string, cc_num bigint, {EVENT_TIME_COLUMN} timestamp_ntz,"
            " earlier_frauds bigint, last_fraud_time timestamp_ntz",
            key=("trans_num",),
            by_day_of=EVENT_TIME_COLUMN,
        )

    def result(self) -> DataFrame:
        return self.results.read().drop(EVENT_TIME_COLUMN)

    def fold(self, batch: DataFrame, days: set[int], batch_id: int) -> None:
        batch = batch.where("cc_num IS NOT NULL")
        first_fraud_times = (
            batch.where("is_fraud")
            .groupBy("cc_num")
            .agg(F.min(EVENT_TIME_COLUMN).alias("onset"))
        )
        candidates = lookup(
            self.admitted.read(_shift_days(days, 0, 1)),
            first_fraud_times,
            ["cc_num"],
            how="inner",
        )
        charges = batch.unionByName(
            candidates.where(f"{EVENT_TIME_COLUMN} > onset").drop("onset")
        ).distinct()
        frauds = _filter_to_batch_cards(
            batch, self.admitted.read(_shift_days(days, -1, 0, 1)).where("is_fraud")
        )
        self.results.upsert(
            find_charges_after_fraud(charges, frauds, timedelta(days=1)), batch_id
        )


def _initial_counts() -> list[Column]:
    return [expr("1 AS transactions"), expr("int(is_fraud) AS fraud_transactions")]


def _count_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNTS]


def _shift_days(days: set[int], *offsets: int) -> set[int]:
    return {day + offset for day in days for offset in offsets}


def _filter_to_batch_cards(batch: DataFrame, df: DataFrame) -> DataFrame:
    return matched(df, batch.select("cc_num").distinct(), ["cc_num"])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge time spans that have the same card and `span` value."""
    merged = spans.groupBy("cc_num", "span").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("transactions").alias("transactions"),
        sum_money("total_amt").alias("total_amt"),
    )
    return merged.drop("span")
