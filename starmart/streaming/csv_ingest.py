"""Exactly-once streaming ingestion of CSV files, each parsed using its own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from starmart.model import EVENT_TIME_COLUMN, TRANSACTION_TYPES
from starmart.operators.reshape import union_all
from starmart.scratch import persisted
from starmart.sources import csv_lines
from starmart.sources.tables import Table
from starmart.streaming.jobs import StreamJob, to_ddl_schema


def watch_csv(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from new files in a folder. Files must be moved in atomically."""
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return csv_lines.with_file_position(reader.text(folder))


class CsvIngestJob(StreamJob):
    """Append accepted rows, quarantine rejected lines, and log per-file counts of both.

    The input stream must come from `watch_csv` or already have a `line_id` column. In both cases,
    a file must not span micro-batches.
    """

    @property
    def accepted(self) -> Table:
        """Parsed, typed rows, including duplicate transactions."""
        source_types = {"file_name": "string", "line_id": "bigint"}
        extra_types = {"extra_columns": "map<string,string>"}
        return self.table(
            "accepted",
            to_ddl_schema({**source_types, **TRANSACTION_TYPES, **extra_types}),
        )

    @property
    def rejected(self) -> Table:
        """Lines that failed to parse, with the rejection reason."""
        return self.table(
            "rejected",
            "line_id bigint, file_name string, raw_line string, reason string, bad_columns string",
        )

    @property
    def log(self) -> Table:
        """Ingestion log with one row per file, written after the file's rows are committed."""
        return self.table(
            "log",
            "file_name string, accepted_lines bigint, rejected_lines bigint, fraud_lines bigint,"
            " first_time timestamp_ntz, last_time timestamp_ntz",
        )

    def start(self, stream_df: DataFrame) -> list[StreamingQuery]:
        return [self.run("ingest", stream_df, self._ingest)]

    def result(self) -> DataFrame:
        return self.log.read()

    def _ingest(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            batch_df
            if "line_id" in batch_df.columns
            else csv_lines.number_lines(batch_df)
        )
        with persisted(
            csv_lines.parse_records(lines_df, TRANSACTION_TYPES).drop("header")
        ) as parsed_df:
            accepted_df = self.accepted.append(csv_lines.accepted(parsed_df), batch_id)
            rejected_df = self.rejected.append(csv_lines.rejected(parsed_df), batch_id)
        log_inputs = [
            lines_df.select("file_name"),
            accepted_df.select("file_name", "line_id", "is_fraud", EVENT_TIME_COLUMN),
            rejected_df.select("file_name", "reason"),
        ]
        file_stats_df = (
            union_all(log_inputs)
            .groupBy("file_name")
            .agg(
                count("line_id").alias("accepted_lines"),
                count("reason").alias("rejected_lines"),
                expr("count_if(is_fraud = 1)").alias("fraud_lines"),
                F.min(EVENT_TIME_COLUMN).alias("first_time"),
                F.max(EVENT_TIME_COLUMN).alias("last_time"),
            )
        )
        self.log.append(file_stats_df, batch_id)
