"""Incremental aggregation over at-least-once sources, where duplicates can arrive at any time."""

from abc import abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.scratch import materialize
from shelfcast.streaming.job import StreamJob


def add(new: Column, stored: Column) -> Column:
    """Add two counts or sums, treating null as zero."""
    return F.zeroifnull(new) + F.zeroifnull(stored)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate an update-mode stream, emitting each row only in its first micro-batch.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to the same task, whereas partial
    aggregation combines them before the shuffle. Spark fixes the timestamp per micro-batch and
    reuses it on retry, so a row is new if its first and last seen timestamps are equal.
    """
    grouped = stream_df.withColumn("seen_at", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = F.min("seen_at") == F.max("seen_at")
    return grouped.agg(is_new.alias("is_new")).where("is_new").drop("is_new")


class IncrementalAggregationJob(StreamJob):
    """A job that maintains running aggregates by ``key`` over its deduplicated source.

    ``merges`` maps each aggregate column to a function that combines the batch and stored values.
    Each stored row records the last batch ID applied to it, which makes retries idempotent.
    """

    key: tuple[str, ...]
    merges: Mapping[str, Callable[[Column, Column], Column]]

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = KeyedTable(spark, f"{self.folder}/result", self.key)

    @abstractmethod
    def totals_of(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a micro-batch of previously unseen rows by ``key``."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        totals = self.totals_of(batch_df).withColumn("batch_id", F.lit(batch_id))
        self.table.upsert(self._merged(totals) if self.table.version() else totals)

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def _merged(self, totals: DataFrame) -> DataFrame:
        totals = materialize(totals, "totals")
        existing = self.table.read(matching=totals.select(*self.key))
        existing = existing.select(*self.key, F.struct("*").alias("stored"))
        stored = F.col("stored")
        merged = {
            name: merge(F.col(name), stored[name])
            for name, merge in self.merges.items()
        }
        return (
            totals.join(existing, list(self.key), "left")
            .where(~stored["batch_id"].eqNullSafe(F.col("batch_id")))
            .withColumns(merged)
            .drop("stored")
        )
