"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from ticketlens.sources.files import NO_SUCCESS_MARKER_OPTIONS, FileSystem

# Maps each DataFrame returned by ``sized`` in the innermost ``temporary_results`` block to its directory.
_temporary_checkpoints: ContextVar[dict[DataFrame, str] | None] = ContextVar(
    "temporary", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``; only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    # A SparkContext started with this setting has already created its checkpoint directory.
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ticketlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def sized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so that the optimizer uses its actual size instead of an estimate.

    Spark assumes that an aggregate of a large table is also large, and would shuffle the other side of
    a join before learning the real size. With accurate statistics, the aggregate is broadcast up front
    if it is under the session's threshold, and shuffled otherwise. Iterative jobs also store their state
    this way: a checkpoint inherits the estimate and every join multiplies it, so after several
    iterations the number has too many digits for query planning to handle.
    """
    path = new_scratch_path(df.sparkSession, "sized")
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    if (checkpoint_paths := _temporary_checkpoints.get()) is not None:
        checkpoint_paths[materialized_df] = path
    return materialized_df


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` with ``sized`` and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = sized(df.observe(observation, count(lit(1)).alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def temporary_results() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the directories ``sized`` wrote in the block, except for DataFrames passed to ``keep``."""
    checkpoint_paths: dict[DataFrame, str] = {}

    def keep(df: DataFrame) -> DataFrame:
        checkpoint_paths.pop(df)
        return df

    token = _temporary_checkpoints.set(checkpoint_paths)
    try:
        yield keep
    finally:
        _temporary_checkpoints.reset(token)
        for df, path in checkpoint_paths.items():
            FileSystem(df.sparkSession, path).discard(path)
