"""Helpers for measuring the shuffle volume and task counts of Spark workloads."""

import uuid
from typing import NamedTuple

from py4j.protocol import Py4JJavaError


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_written: int


def collect_shuffle_metrics(spark, workload):
    """Run ``workload`` and return its result with each stage's task and shuffle row counts."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        result = workload()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stages = []
    for stage_id in {sid for job in jobs for sid in job.stageIds}:
        try:
            attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # In long sessions the status store evicts skipped stages first; they shuffled nothing.
            if "No stage with id" not in str(error):
                raise
        else:
            row_counts = attempt.shuffleReadRecords(), attempt.shuffleWriteRecords()
            stages.append(StageMetrics(attempt.numTasks(), *row_counts))
    assert stages
    return result, stages


def measure_max_rows_per_task(spark, workload):
    """Return the result of ``workload`` and the highest per-stage mean of shuffle rows read per task."""
    result, stages = collect_shuffle_metrics(spark, workload)
    return result, max(stage.rows_read / max(stage.tasks, 1) for stage in stages)
