"""Maintain the SCD Type 2 history of a table that is rebuilt on every run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import timestamp
from shelfcast.operators.versions import merge_snapshot, as_open_versions
from shelfcast.sources.stored import StoredTable

_OPEN, _CLOSED = "open", "closed"


class SnapshotHistory:
    """SCD Type 2 history of a table, with each row version valid from one run to a later one.

    By default, each run versions every row and sets its ``updated_at``. With ``changes_only``,
    only changed rows get a new version. Open and closed versions are partitioned separately, so
    a run reads and rewrites only the open partition, regardless of the size of the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        changes_only: bool = False,
    ) -> None:
        status = F.when(F.isnull("valid_to"), _OPEN).otherwise(_CLOSED)
        self._table = StoredTable(spark, path, partition_by=status)
        self._key = key
        self._changes_only = changes_only

    def exists(self) -> bool:
        """Check whether any snapshot has been recorded."""
        return self._table.exists()

    def record(self, rows: DataFrame, run_time: datetime) -> None:
        """Atomically merge the snapshot taken at ``run_time`` into the history."""
        if not self._changes_only:
            rows = rows.withColumn("updated_at", timestamp(run_time))
        if self.exists():
            versions_df = merge_snapshot(
                self.current(), rows, self._key, run_time, self._changes_only
            )
        else:
            versions_df = as_open_versions(rows, run_time)
        self._table.replace_partitions(versions_df, [_OPEN])

    def read(self) -> DataFrame:
        """Return all row versions."""
        return self._table.read()

    def current(self) -> DataFrame:
        """Return the open version of every row."""
        return self._table.read([_OPEN])

    def as_of(self, as_of_time: datetime) -> DataFrame:
        """Return the versions that were valid at ``as_of_time``."""
        as_of_ts = timestamp(as_of_time)
        not_yet_closed = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
        return self._reaching_back_to(as_of_time).where(
            (F.col("valid_from") <= as_of_ts) & not_yet_closed
        )

    def opened_at(self, run_time: datetime) -> DataFrame:
        """Return the versions created by the run at ``run_time``."""
        return self._reaching_back_to(run_time).where(
            F.col("valid_from") == timestamp(run_time)
        )

    def _reaching_back_to(self, as_of_time: datetime) -> DataFrame:
        """Read the history, pruning closed versions if no version starts after ``as_of_time``."""
        newer_df = self.current().where(F.col("valid_from") > timestamp(as_of_time))
        return self.current() if newer_df.count() == 0 else self.read()
