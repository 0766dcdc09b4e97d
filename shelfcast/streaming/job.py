"""Base class for defining, starting and replaying streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from threading import RLock
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.ordered import get_rows_per_task
from shelfcast.sources.files import Folder
from shelfcast.sources.readers import read_source, find_source_folder
from shelfcast.sources.schemas import TableSpec
from shelfcast.sources.writers import parquet_writer

REPLAY_BATCHES = 3

# State is unbounded without a watermark, so store it on disk in RocksDB instead of on the heap.
# Values already set on the session take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Prevents one job from unsetting a config while another job is starting with it.
_SETTINGS_LOCK = RLock()


class StreamJob(ABC):
    """A job that incrementally updates a result table from a stream of ``source`` rows.

    Tables and the checkpoint are stored together under ``output_dir``. Restarting with the same
    directory resumes from the checkpoint.
    """

    name: str
    source: TableSpec
    # Static tables passed to the constructor after ``output_dir``.
    fixed: tuple[TableSpec, ...] = ()

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = f"{output_dir}/{self.name}"

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, output_dir: str) -> Self:
        """Create the job, reading any static tables it needs from ``data_dir``."""
        return cls(
            spark,
            output_dir,
            *(read_source(spark, data_dir, spec) for spec in cls.fixed),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, with any state managed by Spark."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the result. Must be idempotent, as failed batches are retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self,
        landing_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the Parquet files in ``landing_dir``.

        With a trigger ``interval``, such as '5 minutes', the query keeps polling the directory.
        Otherwise, it processes the currently available files and stops.
        """
        reader = self.spark.readStream.schema(self.source.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(reader.parquet(landing_dir))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply_batch)
            .trigger(**trigger)
        )
        with _apply_default_settings(self.spark, _STATE_STORE_DEFAULTS):
            return writer.start()

    def replay(self, data_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Stream the source table in ``data_dir`` through the job and return the result.

        A source directory with at least ``batches`` files is streamed in place. Any other source
        is first split into a landing directory, once. Adaptive query execution can't resize state
        partitions, so their count is derived from the table size unless set on the session.
        """
        df = read_source(self.spark, data_dir, self.source)
        row_count = df.count()
        landing_dir = find_source_folder(self.spark, data_dir, self.source)
        if landing_dir is None or len(df.inputFiles()) < batches:
            landing_dir = self._split_into_files(df, ceil(row_count / batches))
        n_files = len(
            self.spark.read.schema(self.source.schema).parquet(landing_dir).inputFiles()
        )

        cores = self.spark.sparkContext.defaultParallelism
        partitions = max(cores, ceil(row_count / get_rows_per_task(df)))
        with _apply_default_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(partitions)}
        ):
            query = self.start(
                landing_dir, files_per_batch=max(1, round(n_files / batches))
            )
        query.awaitTermination()
        return self.result()

    def _split_into_files(self, rows: DataFrame, rows_per_file: int) -> str:
        """Get or create the landing directory. Restarts reuse its files to avoid duplicates."""
        folder = Folder(self.spark, self.folder)
        if not folder.has("landing"):
            name = f"landing-{uuid4().hex}"
            parquet_writer(rows).save(
                f"{self.folder}/{name}", maxRecordsPerFile=rows_per_file
            )
            folder.create_text("landing", name)
        return f"{self.folder}/{folder.read_text('landing')}"


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. Queries started in the block keep a copy."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
