"""Streaming jobs that deduplicate, load and monitor the live feed. Late data is never dropped.

Messages must arrive in `feed_no` order across micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.columns import alias_columns, quoted
from starmart.functions.numbers import total
from starmart.model import (
    CUSTOMERS,
    FEED_TYPES,
    MERCHANTS,
    EVENT_TIME_COLUMN,
    TRANSACTION_COLUMNS,
    StarSchema,
)
from starmart.operators.reshape import nan_to_null, select_columns, union_all
from starmart.plans.star import FACT_COLUMNS, FACT_INPUTS, attach_ids, split_time
from starmart.scratch import persisted, stage
from starmart.sources.parquet import write_once
from starmart.sources.tables import Table
from starmart.streaming.arrivals import (
    get_first_arrivals,
    count_arrivals,
    first_arrivals,
)
from starmart.streaming.jobs import StreamJob, to_ddl_schema, watch_parquet

FEED_SCHEMA = to_ddl_schema(FEED_TYPES)


def watch_feed(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from the Parquet files that arrive in a folder."""
    return watch_parquet(spark, folder, FEED_SCHEMA, max_files_per_batch)


class FeedDeduplicationJob(StreamJob):
    """Keep the first message per transaction, no matter how late its duplicates arrive."""

    @property
    def cleaned(self) -> Table:
        """The deduplicated messages."""
        return self.table("cleaned", FEED_SCHEMA)

    def start(self, stream_df: DataFrame) -> list[StreamingQuery]:
        arrival_counts_df = count_arrivals(stream_df, "trans_num")
        return [
            self.run("clean", arrival_counts_df, self.cleaned.append, first_arrivals)
        ]

    def result(self) -> DataFrame:
        return self.cleaned.read()


class StarLoadJob(StreamJob):
    """Load new transactions as fact rows, looking up surrogate keys in a static star schema.

    An unknown card or merchant gets a null id and is recorded in `unmatched`. Existing transaction
    ids seed the streaming state in the first micro-batch and are never read again.
    """

    def __init__(self, star: StarSchema, folder: str, interval: str = "0 seconds"):
        super().__init__(star.transactions.sparkSession, folder, interval)
        self.star = star

    @property
    def received(self) -> Table:
        """The first message of each new transaction, including its dimensions' natural keys."""
        columns = ("feed_no", *FACT_INPUTS)
        return self.table(
            "received", to_ddl_schema({name: FEED_TYPES[name] for name in columns})
        )

    @property
    def facts(self) -> Table:
        """The transaction fact table."""
        return self.table(
            "facts",
            "trans_num string, customer_id bigint, merchant_id bigint, date_id int,"
            " trans_time string, amt double, is_fraud bigint, merch_lat double, merch_long double",
        )

    @property
    def unmatched(self) -> Table:
        """Distinct cards and (merchant, category) pairs with no matching dimension row."""
        return self.table(
            "unmatched",
            "dimension string, cc_num bigint, merchant string, category string",
            key=("dimension", "cc_num", "merchant", "category"),
        )

    def start(self, stream_df: DataFrame) -> list[StreamingQuery]:
        customers_df = stage(CUSTOMERS.lowest_ids(self.star.customer))
        merchants_df = stage(MERCHANTS.lowest_ids(self.star.merchant))

        def load_batch(first_arrivals_df: DataFrame, batch_id: int) -> None:
            # Adaptive query execution (AQE) is disabled for stateful queries. Reading the rows back
            # from their table lets the joins use AQE and size statistics.
            received_df = self.received.append(first_arrivals_df, batch_id)
            with persisted(
                split_time(attach_ids(received_df, customers_df, merchants_df))
            ) as enriched_df:
                self._write(enriched_df, batch_id)

        transactions_df = stream_df.where("trans_num IS NOT NULL").select(
            "feed_no", *FACT_INPUTS
        )
        arrival_counts_df = count_arrivals(
            transactions_df, "trans_num", self._standing_keys()
        )
        return [self.run("load", arrival_counts_df, load_batch, first_arrivals)]

    def result(self) -> DataFrame:
        return self.facts.read()

    def _standing_keys(self) -> DataFrame:
        path = f"{self.folder}/standing_keys"
        write_once(
            self.spark, path, lambda: self.star.transactions.select("transaction_id")
        )
        return watch_parquet(self.spark, path, "transaction_id string")

    def _write(self, enriched_df: DataFrame, batch_id: int) -> None:
        self.facts.append(select_columns(enriched_df, FACT_COLUMNS), batch_id)
        unmatched_df = union_all(
            enriched_df.where(isnull(dimension.id_column)).select(
                lit(name).alias("dimension"), *dimension.keys
            )
            for name, dimension in (("customer", CUSTOMERS), ("merchant", MERCHANTS))
        )
        self.unmatched.upsert(unmatched_df.distinct(), batch_id)


class QualityMonitorJob(StreamJob):
    """Count redelivered, resent, incomplete, late and early messages per arrival date."""

    _COUNTS = ("deliveries", "messages", "resent", "incomplete", "late", "early")

    @property
    def days(self) -> Table:
        """Quality metrics with one row per arrival date, overwritten by each micro-batch."""
        count_types = dict.fromkeys(self._COUNTS, "bigint")
        return self.table(
            "days", to_ddl_schema({"arrival_date": "date", **count_types})
        )

    def start(self, stream_df: DataFrame) -> list[StreamingQuery]:
        any_null_sql = " OR ".join(
            f"{quoted(name)} IS NULL" for name in TRANSACTION_COLUMNS
        )
        # Track each delivery by message key and, if it has a `trans_num`, also by transaction key.
        exploded_df = nan_to_null(stream_df).selectExpr(
            "feed_no",
            "trans_num",
            "date(received_at) AS arrival_date",
            f"{any_null_sql} AS incomplete",
            f"received_at - {EVENT_TIME_COLUMN} > INTERVAL 24 HOURS AS late",
            f"received_at < {EVENT_TIME_COLUMN} AS early",
            "explode(IF(trans_num IS NULL, array(true), array(true, false))) AS as_message",
        )
        state_key = expr(
            "IF(as_message, 'message ' || feed_no, 'transaction ' || trans_num)"
        )
        return [
            self.run(
                "monitor",
                count_arrivals(exploded_df, state_key),
                self._add,
                self._count,
            )
        ]

    def result(self) -> DataFrame:
        return self.days.read()

    @staticmethod
    def _count(batch_df: DataFrame) -> DataFrame:
        def count_new_messages(condition: str):
            return expr(f"count_if(as_message AND is_new AND {condition})")

        new_transaction_count = expr("count_if(is_new AND NOT as_message)")
        counts = {
            "deliveries": total(expr("IF(as_message, copies, 0)")),
            "messages": count_new_messages("true"),
            "resent": count_new_messages("trans_num IS NOT NULL")
            - new_transaction_count,
            "incomplete": count_new_messages("incomplete"),
            "late": count_new_messages("late"),
            "early": count_new_messages("early"),
        }
        return (
            get_first_arrivals(batch_df)
            .groupBy("arrival_date")
            .agg(*alias_columns(counts))
        )

    def _add(self, counts_df: DataFrame, batch_id: int) -> None:
        combined_df = counts_df.unionByName(self.days.read())
        sums = [F.sum(name).alias(name) for name in self._COUNTS]
        self.days.replace(combined_df.groupBy("arrival_date").agg(*sums), batch_id)
