"""Helpers for collecting per-stage task metrics from Spark's in-memory status store."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def track_rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track how many rows each stage in the block reads from files. The list is filled on exit."""
    return counting(spark, "inputRecords")


@contextmanager
def counting(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with each stage's metric, e.g. ``shuffleWriteBytes``."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    metric_values = []
    yield metric_values
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    metric_values += [
        getattr(jvm_context.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    ]
