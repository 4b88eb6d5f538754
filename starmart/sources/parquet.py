"""Plain Parquet outputs with atomic writes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmart import storage


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, replacing any previous output, and return the written rows."""
    spark = df.sparkSession
    with storage.replacing(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete output at `path`, first finishing any interrupted swap."""
    return spark.read.parquet(storage.finish_swap(spark, path))


def write_once(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at `path`, building and writing it first if it does not exist."""
    if storage.exists(spark, path):
        return spark.read.parquet(path)
    df = build_df()
    with storage.creating(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(path)


def write_once_with_metrics(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame], *metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `write_once`, but also collect named aggregate metrics during the write.

    The metrics require a separate scan only if the table already exists.
    """
    if storage.exists(spark, path):
        df = write_once(spark, path, build_df)
        return df, df.agg(*metrics).first().asDict()
    observation = Observation()
    return (
        write_once(spark, path, lambda: build_df().observe(observation, *metrics)),
        observation.get,
    )
