"""Caching, checkpointing and shared scratch storage that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from fraudlens.errors import StorageError
from fraudlens.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise StorageError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fraudlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{get_checkpoint_dir(spark)}/fraudlens/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage, preserving its partitions and their order."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in shared storage and read it back.

    Prefer this to a checkpoint for tables with one row per payment: the output is much smaller,
    and later scans benefit from column pruning.
    """
    path = new_scratch_path(frame.sparkSession, "staged")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block; lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def checkpoint_and_measure(
    frame: DataFrame, size_col: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``frame`` and, in the same pass, sum ``size_col`` or count rows if omitted."""
    observation = Observation()
    total = count("*") if size_col is None else zeroifnull(F.sum(size_col))
    return (
        cut_lineage(frame.observe(observation, total.alias("total"))),
        observation.get["total"],
    )
