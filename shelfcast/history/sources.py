"""Maintain the SCD Type 2 history of a source table as payloads revise its rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfcast.ingest.payloads import Feed
from shelfcast.operators.ordered import OrderedGroups, find_large_groups
from shelfcast.operators.reshape import union_all
from shelfcast.operators.versions import number_versions
from shelfcast.sources.literals import create_literal_table
from shelfcast.sources.stored import StoredTable

# Initial rows sort before fetched records, regardless of their load time.
_OBSERVATION_ORDER = ("is_fetched", "valid_from", "payload_id")


class SourceHistory:
    """SCD Type 2 history of the rows delivered by a feed.

    A separate log stores every record, including unchanged ones. A late-arriving payload can
    split an existing version in two, and only the log shows where the second part begins. This
    makes the history independent of how payloads are batched into runs.
    """

    def __init__(self, spark: SparkSession, feed: Feed, output_dir: str) -> None:
        self._feed = feed
        self._key = list(feed.target.key)
        self._measures = [
            field.name
            for field in feed.target.fields
            if isinstance(field.dataType, DoubleType)
        ]
        self._log = StoredTable(spark, f"{output_dir}/{feed.name}_record_log")
        self._versions = StoredTable(
            spark, f"{output_dir}/{feed.name}_history", feed.partitioning()
        )

    def record(self, payloads_df: DataFrame, initial: DataFrame | None = None) -> None:
        """Atomically merge payloads into the history, skipping those already logged.

        On the first run, the ``initial`` rows of the source table become the first versions. Later
        runs recompute versions only for keys with new records.
        """
        # A run that failed between the two writes left log rows with this same run ID,
        # so their keys are reprocessed now.
        run_id = self._versions.version() + 1
        self._log.append(
            self._new_records(payloads_df).withColumn("run", F.lit(run_id))
        )
        if self._versions.exists():
            self._renumber(run_id)
            return
        if initial is None:
            initial = create_literal_table(
                payloads_df.sparkSession, [], self._feed.target.schema
            )
        seed_df = initial.withColumnRenamed("loaded_at", "valid_from")
        self._versions.overwrite(self._numbered(seed_df, self._log.read()))

    def read(self) -> DataFrame:
        """Return all versions, numbered from 1 within each key."""
        return self._versions.read().drop("is_fetched")

    def _renumber(self, run_id: int) -> None:
        """Recompute versions for the keys in this run, rewriting only their partitions."""
        key_cols, log_df = self._key, self._log.read()
        affected_keys_df = (
            log_df.where(F.col("run") == run_id).select(*key_cols).distinct()
        )
        partitions = self._versions.partitions_of(affected_keys_df)
        existing_df = self._versions.read(partitions)
        seed_df = existing_df.where(~F.col("is_fetched")).join(
            affected_keys_df, key_cols, "left_semi"
        )
        renumbered_df = self._numbered(
            seed_df, log_df.join(affected_keys_df, key_cols, "left_semi")
        )
        unaffected_df = existing_df.join(affected_keys_df, key_cols, "left_anti")
        self._versions.replace_partitions(
            unaffected_df.unionByName(renumbered_df), partitions
        )

    def _new_records(self, payloads_df: DataFrame) -> DataFrame:
        """Extract the per-key records from payloads that have not been logged yet."""
        if self._log.exists():
            logged_ids_df = self._log.read().select("payload_id").distinct()
            payloads_df = payloads_df.join(logged_ids_df, "payload_id", "left_anti")
        return self._feed.statements(payloads_df).withColumnRenamed(
            "loaded_at", "valid_from"
        )

    def _numbered(self, seed_df: DataFrame, records_df: DataFrame) -> DataFrame:
        """Build numbered versions for each key from its initial row and all its logged records."""
        common_cols = [*self._key, *self._measures, "valid_from"]
        observations_df = (
            records_df.select(*common_cols, "payload_id")
            .unionByName(seed_df.select(*common_cols), allowMissingColumns=True)
            .withColumn("is_fetched", F.isnotnull("payload_id"))
        )
        groups = OrderedGroups(observations_df, self._key, _OBSERVATION_ORDER)
        splits = groups.split(find_large_groups(records_df, self._key))
        return union_all(
            number_versions(split, self._measures) for split in splits
        ).select(
            *self._key,
            "version",
            *self._measures,
            "valid_from",
            "valid_to",
            "is_fetched",
        )
