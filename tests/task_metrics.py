"""Collect stage metrics from Spark's status store."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of each stage it executed."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {}
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        # Long-running sessions evict skipped stages first. Check that no executed stage is missing.
        retained = {
            i: store.lastStageAttempt(i)
            for i in job.stageIds
            if tracker.getStageInfo(i)
        }
        n_tasks = sum(stage.numCompleteTasks() for stage in retained.values())
        assert n_tasks >= store.job(job.jobId).numCompletedTasks()
        stages |= retained
    return [stage for stage in stages.values() if stage.numCompleteTasks()]
