"""Row versioning with validity periods (slowly changing dimensions, SCD Type 2)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from shelfcast.functions.arithmetic import nearly_equal
from shelfcast.functions.columns import all_of
from shelfcast.functions.dates import timestamp
from shelfcast.operators.ordered import (
    OrderedGroups,
    next_row,
    previous_row,
    preceding_sum,
)

# Relative differences below this tolerance are treated as floating-point error, not as changes.
CHANGE_TOLERANCE = 1e-12


def as_open_versions(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Mark the rows as open versions, valid from ``run_time`` with a null ``valid_to``."""
    return rows.withColumns(
        {
            "valid_from": timestamp(run_time),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
        }
    )


def merge_snapshot(
    open_versions_df: DataFrame,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
    changes_only: bool,
) -> DataFrame:
    """Merge a snapshot taken at ``run_time`` into a history table's open versions.

    Each snapshot row opens a new version and closes the previous one; with ``changes_only``,
    unchanged rows are skipped. Versions whose key is missing from the snapshot stay open, as do
    versions starting at or after ``run_time``, which makes reruns idempotent. A single join
    produces the closed, unchanged and new versions.
    """
    new_versions_df = as_open_versions(snapshot_df, run_time)
    attributes = F.struct(
        *(name for name in new_versions_df.columns if name not in keys)
    )
    old, new = F.col("old"), F.col("new")
    joined_df = open_versions_df.select(*keys, attributes.alias("old")).join(
        new_versions_df.select(*keys, attributes.alias("new")), list(keys), "full"
    )

    is_superseded = old["valid_from"] < new["valid_from"]
    if changes_only:
        tracked_fields = [
            field for field in snapshot_df.schema if field.name not in keys
        ]
        is_superseded &= ~all_of(
            _is_unchanged(old, new, field) for field in tracked_fields
        )
    closed_at = F.col("closed_at")
    versions = F.array(
        old.withField("valid_to", closed_at),
        F.when(old.isNull() | closed_at.isNotNull(), new),
    )
    return (
        joined_df.withColumn("closed_at", F.when(is_superseded, new["valid_from"]))
        .select(*keys, F.explode(versions).alias("version"))
        .where(F.col("version").isNotNull())
        .select(*keys, "version.*")
        .select(*new_versions_df.columns)
    )


def _is_unchanged(old: Column, new: Column, field: StructField) -> Column:
    if isinstance(field.dataType, DoubleType):
        return nearly_equal(old[field.name], new[field.name], CHANGE_TOLERANCE)
    return old[field.name].eqNullSafe(new[field.name])


def number_versions(observations: OrderedGroups, measures: Sequence[str]) -> DataFrame:
    """Drop consecutive duplicate observations, and add ``version`` and ``valid_to``.

    Each observation must have a ``valid_from``. It starts a new version if its measures differ
    from those of the previous observation in its group, using null-safe equality.
    """
    return (
        observations.scan(previous=previous_row(*measures))
        .where(~F.col("previous").eqNullSafe(F.struct(*measures)))
        .scan(
            earlier_versions=preceding_sum(F.lit(1)), successor=next_row("valid_from")
        )
        .rows()
        .withColumn("version", (F.col("earlier_versions") + 1).cast("int"))
        .withColumn("valid_to", F.col("successor.valid_from"))
        .drop("previous", "earlier_versions", "successor")
    )
