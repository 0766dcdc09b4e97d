"""Shared scratch space that is accessible to all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.writers import parquet_writer

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Only local mode, which runs on a single machine, may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in shared scratch space."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/shelfcast-{app_id}/{purpose}-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the job's output directory: ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once, write it to shared scratch space and read it back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    parquet_writer(rows).save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block.

    Lineage is preserved, so lost partitions are recomputed.
    """
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()
