"""Base class for streaming jobs, and helpers for starting and supervising their queries."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.scratch import scratch_scope
from starmart.session import default_settings, is_local
from starmart.sources.tables import Table

BatchHandler = Callable[[DataFrame, int], object]

# Applied unless the session overrides them. State holds a key for every transaction ever seen, so
# it is stored on disk in RocksDB rather than on the JVM heap.
_QUERY_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def watch_parquet(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def supervise(spark: SparkSession, queries: Sequence[StreamingQuery]) -> None:
    """Block until any query terminates or fails, then stop the others."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoints under one folder.

    Every table commit records its batch id. When restarted on the same folder, a job resumes from
    its checkpoint without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str = "0 seconds"):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def start(self, stream_df: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def table(
        self,
        name: str,
        schema: str,
        key: tuple[str, ...] = (),
        by_day_of: str | None = None,
    ) -> Table:
        """Return a job table, optionally partitioned by the epoch day of the `by_day_of` column."""
        partition_expr = by_day_of and f"unix_date(date({by_day_of}))"
        return Table(self.spark, f"{self.folder}/{name}", key, schema, partition_expr)

    def run(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Start an update-mode query that runs `transform`, then `handler`, on each micro-batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(transform(batch_df), batch_id)

        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(processingTime=self.interval)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .foreachBatch(process_batch)
        )
        defaults = dict(_QUERY_DEFAULTS)
        if is_local(self.spark):
            # Use one partition per core: each has its own state store and is never coalesced.
            num_cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(num_cores)
        # A query copies the session's settings when it starts.
        with default_settings(self.spark, defaults):
            return writer.start()
