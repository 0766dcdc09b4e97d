"""Parquet tables with atomic commits.

Overwriting a Parquet directory in place deletes the old data before the new data is durable.
Instead, each write goes to a new directory, and a small numbered commit file then lists the
directories that make up the table. A job that fails before committing leaves the table unchanged,
and readers get snapshot isolation. Data is never deleted. Concurrent writers are not supported.
"""

from collections.abc import Iterable, Sequence
from itertools import chain
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.reshape import union_all
from shelfcast.sources.files import CommitLog, Folder
from shelfcast.sources.literals import create_literal_table
from shelfcast.sources.writers import parquet_writer

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class StoredTable:
    """A versioned Parquet table stored in its own directory.

    ``partition_by`` is a non-null, low-cardinality partition expression, such as the year.
    It is only required for writes. Partitions can be read and replaced independently.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Column | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._commits = CommitLog(spark, path)

    def version(self) -> int:
        """Return the current table version, which is the number of commits so far."""
        return self._commits.last_number()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even if it has no rows."""
        return self.version() > 0

    def folders(self) -> dict[str, list[str]]:
        """Return the active data directories by partition, relative to the table path."""
        return self._folders_at(self.version())

    def superseded_folders(self) -> list[str]:
        """List directories from old versions and failed writes that are eligible for cleanup.

        Excludes writes that may still be in progress. Let active readers finish before deleting.
        """
        version = self.version()
        active_dirs = {
            name.split("/")[0] for name in chain(*self._folders_at(version).values())
        }
        data_dirs = (
            name for name in Folder(self.spark, self.path).names() if name[:8].isdigit()
        )
        return [
            name
            for name in data_dirs
            if name not in active_dirs and int(name[:8]) <= version
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions."""
        commit = self._commits.read(self.version())
        folders = commit["folders"]
        schema = StructType.fromJson(commit["schema"])
        partition_values = (
            folders if partitions is None else sorted(set(map(str, partitions)))
        )
        names = list(
            chain.from_iterable(folders.get(value, []) for value in partition_values)
        )
        if not names:
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )

    def read_years(self) -> DataFrame:
        """Read a table partitioned by the year of ``month``, with partition pruning on ``month``.

        Each year's scan rewrites ``month`` as a CASE over twelve literals. When a month filter
        matches none of them, the optimizer drops the scan and that year's files are never opened.
        """

        def scan_year(year: str) -> DataFrame:
            month_starts = (
                f"DATE '{int(year):04d}-{month:02d}-01'" for month in range(1, 13)
            )
            cases = " ".join(f"WHEN {start} THEN {start}" for start in month_starts)
            return self.read([year]).withColumn(
                "month", F.expr(f"CASE month {cases} END")
            )

        years = sorted(self.folders())
        return union_all(map(scan_year, years)) if years else self.read()

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        if self._partition_by is None:
            return [_DEFAULT_PARTITION]
        partitions_df = rows.select(self._partition_by.cast("string")).distinct()
        return sorted(value for (value,) in partitions_df.collect())

    def create_if_missing(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, which may be empty, if it does not exist."""
        if not self.exists():
            self.append(rows)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows."""
        self.replace_partitions(rows, self.folders())

    def append(self, rows: DataFrame) -> list[str]:
        """Append rows and return the partitions written."""
        return self.replace_partitions(rows, [])

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[object]
    ) -> list[str]:
        """Atomically drop ``partitions`` and append ``rows``. Return the partitions written."""
        version = self.version()
        folders = self._folders_at(version)
        for partition in partitions:
            folders.pop(str(partition), None)
        new_folders = self._write(rows, f"{version + 1:08d}-{uuid4().hex}")
        for partition, name in new_folders.items():
            folders.setdefault(partition, []).append(name)
        self._commits.add(
            version + 1, {"folders": folders, "schema": rows.schema.jsonValue()}
        )
        return list(new_folders)

    def _folders_at(self, version: int) -> dict[str, list[str]]:
        return self._commits.read(version)["folders"] if version else {}

    def _write(self, rows: DataFrame, name: str) -> dict[str, str]:
        """Write rows to a new directory and return each partition's relative path."""
        path = f"{self.path}/{name}"
        if self._partition_by is None:
            parquet_writer(rows).save(path)
            return {_DEFAULT_PARTITION: name}
        output_df = rows.withColumn(_PARTITION_COLUMN, self._partition_by)
        parquet_writer(output_df).save(path, partitionBy=_PARTITION_COLUMN)
        prefix = f"{_PARTITION_COLUMN}="
        return {
            entry.removeprefix(prefix): f"{name}/{entry}"
            for entry in Folder(self.spark, path).names()
            if entry.startswith(prefix)
        }


def publish(
    rows: DataFrame, path: str, partition_by: Column | None = None
) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, partition_by)
    table.overwrite(rows)
    return table.read()


def publish_literal(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, path: str
) -> DataFrame:
    """Publish a small in-memory dataset, such as fitted coefficients, as a single file."""
    return publish(create_literal_table(spark, rows, schema).coalesce(1), path)
