"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from closebook.functions.columns import ColumnOrName, alias_columns

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        checkpoint_dir = _get_local_temp_dir().name
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="closebook-", ignore_cleanup_errors=True)


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``rows`` so that the next action also computes the aggregate ``metrics``."""
    observation = Observation()
    return rows.observe(observation, *alias_columns(**metrics)), observation


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return checkpoint(observed_df), observation.get


def checkpoint_counted(
    rows: DataFrame, condition: ColumnOrName | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint and count ``rows``. If ``condition`` is given, count only the matching rows."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        rows, matching=count("*") if condition is None else count_if(condition)
    )
    return checkpointed_df, metrics["matching"]
