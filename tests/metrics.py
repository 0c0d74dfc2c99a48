"""Collect shuffle and task metrics for Spark actions from the session's status store."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with metrics for the jobs run in the block.

    ``shuffled_rows`` and ``shuffled_bytes`` are shuffle write totals. ``most_tasks`` is the maximum
    number of completed tasks in any stage. ``task_memory`` is the highest peak execution memory
    (sorts, aggregations and joins) of any task, in bytes.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled_rows=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
            )
            metrics["most_tasks"] = max(metrics["most_tasks"], stage.numCompleteTasks())
            task_summary = (
                sc._jsc.sc()
                .statusStore()
                .taskSummary(stage_id, stage.attemptId(), quantiles)
            )
            if task_summary.isDefined():
                metrics["task_memory"] = max(
                    metrics["task_memory"],
                    task_summary.get().peakExecutionMemory().apply(0),
                )
