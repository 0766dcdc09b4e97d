"""Write intermediate tables and reports, sizing partitions to avoid small files."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import copy
from math import ceil
from typing import NamedTuple, Self
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.sources.files import Folder
from shelfcast.sources.scratch import materialize, new_scratch_path
from shelfcast.sources.writers import parquet_writer

DOCUMENTS_PER_TASK = 50_000
REPORT_ROWS_PER_FILE = 5_000_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class IntermediateStore:
    """Materializes tables that are at most a few times the size of the input documents.

    The session's shuffle partition count is tuned for its largest shuffle. Without coalescing, each
    small table would be written as that many files unless adaptive query execution merged them.
    """

    def __init__(self, documents: DataFrame) -> None:
        self.tasks = _get_num_partitions(documents, DOCUMENTS_PER_TASK)

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Write the rows to shared scratch space and read them back."""
        return materialize(rows.coalesce(self.tasks), name)


class HashSplit(NamedTuple):
    """One of several equal-sized buckets of the hash space."""

    number: int
    parts: int

    def holds(self, hashes: Column | np.ndarray) -> Column | np.ndarray:
        """Return whether each hash, positive or negative, belongs to this split."""
        return (hashes % self.parts + self.parts) % self.parts == self.number


def make_hash_splits(min_splits: float) -> list[HashSplit]:
    """Divide the hash space into ``ceil(min_splits)`` splits, with a minimum of one."""
    num_splits = max(ceil(min_splits), 1)
    return [HashSplit(index, num_splits) for index in range(num_splits)]


class Workspace(IntermediateStore):
    """An intermediate store that supports batched writes and scoped cleanup."""

    def __init__(self, documents: DataFrame) -> None:
        super().__init__(documents)
        self._spark = documents.sparkSession
        self._folder = new_scratch_path(self._spark, "workspace")

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Write the rows to this workspace and read them back."""
        return self.store_parts([rows], name)

    def store_parts(
        self, parts: Iterable[DataFrame], name: str, **options: str
    ) -> DataFrame:
        """Write the parts sequentially with the given Parquet options and read them as one table.

        Within ``short_lived_shuffles``, only one part's shuffle files are on disk at a time.
        Each part is written before the next is requested, so a generator can then delete its input.
        """
        paths = []
        for part in parts:
            paths.append(f"{self._folder}/{name}-{uuid4().hex}")
            parquet_writer(part.coalesce(self.tasks)).save(
                paths[-1], compression="zstd", **options
            )
        return self._spark.read.schema(part.schema).parquet(*paths)

    @contextmanager
    def temporary(self) -> Iterator[Self]:
        """Yield a temporary workspace whose tables are deleted on exit."""
        temp_workspace = copy(self)
        with Folder(self._spark, self._folder).temporary_child() as folder:
            temp_workspace._folder = folder
            yield temp_workspace


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_report(report: DataFrame, documents: DataFrame) -> DataFrame:
    """Repartition a report with a few bytes per document to avoid small output files.

    This adds a shuffle instead of coalescing, so upstream stages keep their parallelism.
    """
    return report.repartition(_get_num_partitions(documents, REPORT_ROWS_PER_FILE))


def _get_num_partitions(documents: DataFrame, rows_per_partition: int) -> int:
    default_parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, ceil(documents.count() / rows_per_partition))
