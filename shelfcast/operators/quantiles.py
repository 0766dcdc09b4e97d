"""Approximate and exact quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import log_bin
from shelfcast.functions.columns import ColumnOrName, any_of, alias_columns
from shelfcast.operators.ordered import OrderedGroups, get_rows_per_task, preceding_sum
from shelfcast.sources.scratch import materialize

# Each bin is about 0.4% wide, so the full range of doubles needs fewer than 400,000 bins.
BINS_PER_LOG_UNIT = 256


def approximate_quantiles(
    column: ColumnOrName, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return a named aggregate expression per quantile, all sharing one bounded-size sketch."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), ceil(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``row_count`` and one column per quantile for each group.

    Keys must be non-null; null values are ignored. Quantile p is linearly interpolated at position
    p * (n - 1) of the values in ascending order.

    Spark's ``percentile`` would hold an entire group in memory. Instead, the first pass builds a
    fine-grained histogram, and the second sorts only the bins that contain a quantile position.
    """
    binned_df = rows.where(F.col(value_col).isNotNull()).select(
        *keys,
        F.col(value_col).alias("value"),
        log_bin(value_col, BINS_PER_LOG_UNIT).alias("bin")
    )
    positions = {
        name: (F.col("row_count") - 1) * float(p) for name, p in quantiles.items()
    }
    bins_df = materialize(
        _find_quantile_bins(binned_df, keys, list(positions.values())), "quantile-bins"
    )

    bin_key = [*keys, "bin"]
    value_counts_df = (
        binned_df.join(bins_df, bin_key, "left_semi").groupBy(*bin_key, "value").count()
    )
    ordered_groups = OrderedGroups(value_counts_df, bin_key, ["value"])
    if not bins_df.where(F.col("count") > get_rows_per_task(rows)).isEmpty():
        ordered_groups = ordered_groups.sliced_evenly()
    value_offsets_df = (
        ordered_groups.scan(offset=preceding_sum("count"))
        .rows()
        .join(bins_df.drop("count"), bin_key)
        .withColumn("start", F.col("start") + F.col("offset"))
    )
    return value_offsets_df.groupBy(*keys, "row_count").agg(
        *alias_columns(
            {
                name: _interpolate_quantile(position)
                for name, position in positions.items()
            }
        )
    )


def _find_quantile_bins(
    binned_df: DataFrame, keys: Sequence[str], positions: list[Column]
) -> DataFrame:
    """Return the bins containing each position's floor or ceiling, with count and start offset."""
    group_window = Window.partitionBy(*keys)
    histogram_df = binned_df.groupBy(*keys, "bin").count()
    bin_offsets_df = histogram_df.withColumns(
        {
            "start": F.sum("count").over(group_window.orderBy("bin")) - F.col("count"),
            "row_count": F.sum("count").over(group_window),
        }
    )
    return bin_offsets_df.where(
        any_of(
            _bin_contains(F.floor(pos)) | _bin_contains(F.ceil(pos))
            for pos in positions
        )
    )


def _bin_contains(position: Column) -> Column:
    return (F.col("start") <= position) & (position < F.col("start") + F.col("count"))


def _interpolate_quantile(position: Column) -> Column:
    lower = F.max(F.when(_bin_contains(F.floor(position)), F.col("value")))
    upper = F.max(F.when(_bin_contains(F.ceil(position)), F.col("value")))
    return lower + (upper - lower) * (position - F.floor(position))
