"""A stored table for frequent small upserts whose cost scales with batch size, not table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.merge import get_latest_records
from shelfcast.sources.stored import StoredTable

COMPACT_AFTER = 24
WRITTEN_IN_COLUMN = "written_in"
_IS_CHANGE_COLUMN = "is_change"
_BASE, _CHANGES = "base", "changes"


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base snapshot plus later changes.

    An upsert only appends its rows; reads merge them with the base. After ``compact_after``
    upserts, the changes are compacted into a new base to keep reads cheap.

    By default, the last write wins for each key. With ``order``, the row with the highest values
    in those columns wins regardless of write order. Upserts are idempotent in both cases.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[str] = (),
        compact_after: int = COMPACT_AFTER,
    ) -> None:
        self._table = StoredTable(
            spark, path, F.when(F.col(_IS_CHANGE_COLUMN), _CHANGES).otherwise(_BASE)
        )
        self._key = list(key)
        self._order = list(order)
        self._compact_after = compact_after

    def version(self) -> int:
        """Return the number of commits so far, or 0 if the table doesn't exist."""
        return self._table.version()

    def create_if_missing(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` (one per key) if it doesn't exist."""
        self._table.create_if_missing(self._stamped(rows, version=1, is_change=False))

    def upsert(self, rows: DataFrame) -> int:
        """Atomically upsert ``rows`` (one per key) and return the version that wrote them."""
        version = self.version() + 1
        self._table.append(self._stamped(rows, version, is_change=True))
        if self._pending_upserts() >= self._compact_after:
            self.compact()
        return version

    def compact(self) -> None:
        """Compact pending changes into a new base without changing the rows that readers see."""
        self._table.overwrite(
            self.read_with_version().withColumn(_IS_CHANGE_COLUMN, F.lit(False))
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered to the keys in ``matching``.

        ``matching`` has some or all of the key columns. If it is a small stored table, only the
        matching rows are shuffled.
        """
        return self.read_with_version(matching).drop(WRITTEN_IN_COLUMN)

    def read_with_version(self, matching: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but include the table version that wrote each row as ``written_in``."""
        base, changes = (
            self._part(partition, matching) for partition in (_BASE, _CHANGES)
        )
        changed_keys = changes.select(*self._key)
        if self._order:
            changes = changes.unionByName(
                base.join(changed_keys, self._key, "left_semi")
            )
        if self._order or self._pending_upserts() > 1:
            changes = get_latest_records(
                changes, self._key, [*self._order, WRITTEN_IN_COLUMN]
            )
        unchanged = base.join(changed_keys, self._key, "left_anti")
        return unchanged.unionByName(changes).select(*base.columns)

    def _part(self, partition: str, matching: DataFrame | None) -> DataFrame:
        df = self._table.read([partition]).drop(_IS_CHANGE_COLUMN)
        if matching is None:
            return df
        return df.join(matching, matching.columns, "left_semi").select(*df.columns)

    def _pending_upserts(self) -> int:
        return len(self._table.folders().get(_CHANGES, []))

    @staticmethod
    def _stamped(rows: DataFrame, version: int, is_change: bool) -> DataFrame:
        return rows.withColumns(
            {WRITTEN_IN_COLUMN: F.lit(version), _IS_CHANGE_COLUMN: F.lit(is_change)}
        )
