"""Helpers for materializing intermediate results on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starmart import storage
from starmart.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the session ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = storage.TemporaryFolder(
            spark, tempfile.gettempdir(), "starmart"
        ).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the application or `scratch_scope` exits."""
    temp_dir = storage.TemporaryFolder(spark, shared_folder(spark), f"starmart-{label}")
    if scope := _SCOPE.get():
        scope.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created within the block or decorated job."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so its rows and partitioning are stable across later actions."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch Parquet table and read it back.

    Unlike a checkpoint, this supports column pruning and gives the planner accurate size
    statistics for broadcast join decisions.
    """
    path = f"{scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `stage`, but also return the row count observed during the write."""
    observation = Observation()
    return (
        stage(df.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
