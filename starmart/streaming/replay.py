"""Backfill by replaying stored rows through a streaming job, one delivery at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string

from starmart import storage
from starmart.scratch import scratch_folder
from starmart.streaming.jobs import StreamJob, watch_parquet


def replay(job: StreamJob, df: DataFrame, delivery_number: Column) -> DataFrame:
    """Replay `df` through a new job in `delivery_number` order and return the job's result."""
    spark = df.sparkSession
    replay_dir = scratch_folder(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/inbox"
    deliveries_df = df.withColumn("delivery", format_string("%010d", delivery_number))
    deliveries_df.write.partitionBy("delivery").parquet(staging_dir)
    storage.make_folder(spark, input_dir)

    queries = job.start(watch_parquet(spark, input_dir, df.schema.toDDL()))
    try:
        for name in storage.list_names(spark, staging_dir):
            if name.startswith("delivery="):
                storage.rename(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
                queries[0].processAllAvailable()
        for query in queries[1:]:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return job.result()
