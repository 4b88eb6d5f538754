"""Measure a job's I/O using Spark stage metrics."""

import uuid
from contextlib import contextmanager
from typing import NamedTuple


class StageMetrics(NamedTuple):
    """The number of rows a stage read from files and wrote to tables."""

    rows_read: int
    rows_written: int


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with `StageMetrics` for each stage the block ran."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = []
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Skipped stages may already have been evicted from the status store.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.append(StageMetrics(stage.inputRecords(), stage.outputRecords()))
