"""Helpers for collecting Spark shuffle and input metrics in tests."""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def measure_shuffle_write_bytes(spark: SparkSession, work: Callable[[], Any]) -> int:
    """Run ``work`` and return the total shuffle bytes written by its jobs."""
    return sum(stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, work))


def measure_shuffle_write_rows(spark: SparkSession, work: Callable[[], Any]) -> int:
    """Run ``work`` and return its shuffle write row count, which is independent of compression."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, work)
    )


def measure_input_rows(spark: SparkSession, work: Callable[[], Any]) -> int:
    """Run ``work`` and return the number of rows its jobs read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, work))


def _run_and_get_stages(spark: SparkSession, work: Callable[[], Any]) -> list[Any]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        work()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [status_store.lastStageAttempt(stage) for stage in stage_ids]
