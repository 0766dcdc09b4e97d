"""Skew-tolerant window functions, such as lag and running totals, for groups of any size.

A window sorts each group in one task. Groups that are too large for that are split into slices of
consecutive rows. The window then runs within each slice, and the contribution of the other slices
is computed from one summary row per slice and joined back. Both paths produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.columns import ColumnOrName, any_of, alias_columns
from shelfcast.sources.scratch import materialize

ROWS_PER_TASK_CONF = "spark.shelfcast.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

_SLICE_COLUMN = "_slice"


def get_rows_per_task(rows: DataFrame) -> int:
    """Return the maximum group size to sort in one task, from the DataFrame's session config."""
    return int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK))
    )


def find_large_groups(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys of groups that exceed the per-task row limit."""
    return (
        rows.groupBy(*key_cols)
        .count()
        .where(F.col("count") > get_rows_per_task(rows))
        .select(*key_cols)
    )


@dataclass(frozen=True)
class WindowScan:
    """Specification of a window function that can be computed slice by slice.

    ``over`` builds the window expression. It is applied to the values within a slice, and to the
    slice summaries within a group. ``summary`` aggregates a slice, given the value and the sort
    key. ``combine`` merges the result within the slice with that of the other slices.
    """

    value: ColumnOrName
    over: Callable[[ColumnOrName, WindowSpec], Column]
    summary: Callable[[ColumnOrName, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: str) -> WindowScan:
    """Build a scan for a struct of the previous row's columns; null in a group's first row."""
    return WindowScan(
        F.struct(*columns),
        lambda row, window: F.lag(row).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: str) -> WindowScan:
    """Build a scan for a struct of the next row's columns; null in a group's last row."""
    return WindowScan(
        F.struct(*columns),
        lambda row, window: F.lead(row).over(window),
        F.min_by,
        F.coalesce,
    )


def preceding_sum(value: ColumnOrName) -> WindowScan:
    """Build a scan for the running sum of a group's preceding rows; 0 in the first row."""
    return WindowScan(
        value,
        over=lambda value, window: F.coalesce(
            F.sum(value).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summary=lambda value, _: F.sum(value),
        combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def preceding_max(value: ColumnOrName) -> WindowScan:
    """Build a scan for the running maximum of a group's preceding values; null if none exist."""
    return WindowScan(
        value,
        over=lambda value, window: F.max(value).over(_preceding_rows_frame(window)),
        summary=lambda value, _: F.max(value),
        combine=F.greatest,
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, which must be unique per group."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def sliced_by(self, slice_key: Column) -> "OrderedGroups":
        """Slice by a non-null key that is non-decreasing in sort order, such as the hour."""
        return replace(self, frame=self.frame.withColumn(_SLICE_COLUMN, slice_key))

    def sliced_evenly(self) -> "OrderedGroups":
        """Range-partition into slices of roughly the per-task row limit, regardless of skew.

        Spark samples the range bounds, so the slices are materialized to keep them stable across
        downstream reads and retries.
        """
        num_slices = max(1, ceil(self.frame.count() / get_rows_per_task(self.frame)))
        partitioned_df = self.frame.repartitionByRange(
            num_slices, *self.keys, *self.order
        )
        sliced_df = partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        return replace(self, frame=materialize(sliced_df, "slices"))

    def split(self, large_keys_df: DataFrame) -> list["OrderedGroups"]:
        """Split off any groups in ``large_keys_df``, so only they incur the cost of slicing."""
        if large_keys_df.isEmpty():
            return [self]
        large_keys_df = materialize(large_keys_df, "large-groups")
        small_groups = replace(
            self, frame=self.frame.join(large_keys_df, list(self.keys), "left_anti")
        )
        large_groups = replace(
            self, frame=self.frame.join(large_keys_df, list(self.keys), "left_semi")
        )
        return [small_groups, large_groups.sliced_evenly()]

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by the condition."""
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **scans: WindowScan) -> "OrderedGroups":
        """Add one column for each scan."""
        if _SLICE_COLUMN not in self.frame.columns:
            return replace(self, frame=self._scan_within(self.keys, scans))
        scanned_df = self._scan_within([*self.keys, _SLICE_COLUMN], scans)
        joined_df = scanned_df.join(
            self._scan_across_slices(scans), [*self.keys, _SLICE_COLUMN], "left"
        )
        combined_exprs = {
            name: scan.combine(F.col(name), F.col("_carried")[name])
            for name, scan in scans.items()
        }
        return replace(
            self,
            frame=joined_df.withColumns(combined_exprs).select(*scanned_df.columns),
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal slice column."""
        return self.frame.drop(_SLICE_COLUMN)

    def _scan_within(
        self, partition_cols: Sequence[str], scans: dict[str, WindowScan]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return self.frame.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )

    def _scan_across_slices(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Compute the values carried into each slice from the other slices in its group, if any."""
        sort_key = F.struct(*self.order)
        summaries_df = self.frame.groupBy(*self.keys, _SLICE_COLUMN).agg(
            *alias_columns(
                {
                    name: scan.summary(scan.value, sort_key)
                    for name, scan in scans.items()
                }
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carried_values = F.struct(
            *alias_columns(
                {name: scan.over(name, window) for name, scan in scans.items()}
            )
        )
        has_neighbor = any_of(
            F.lag(_SLICE_COLUMN, offset).over(window).isNotNull() for offset in (1, -1)
        )
        return (
            summaries_df.withColumns(
                {"_carried": carried_values, "_has_neighbor": has_neighbor}
            )
            .where("_has_neighbor")
            .select(*self.keys, _SLICE_COLUMN, "_carried")
        )
