"""Exact ranking within arbitrarily large groups."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import log_bin
from shelfcast.operators.ordered import OrderedGroups, get_rows_per_task, preceding_sum
from shelfcast.sources.scratch import materialize


def with_rank_and_totals(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add each row's descending ``rank`` and its group's ``group_rows`` and ``group_total``.

    Ties share a rank; keys and values must be non-null. Group sizes are computed first. If any
    group is too large for one task, all groups are binned by value. Rows are then ranked within
    their bin and offset by the number of rows in higher bins, taken from a histogram. The rows
    are shuffled only once, unless a single bin is also too large.
    """
    rows_per_task = get_rows_per_task(rows)
    group_window = Window.partitionBy(*keys)
    max_group_size = _get_max_count(rows.groupBy(*keys).count())
    if max_group_size <= rows_per_task:
        totals = {
            "group_rows": F.count("*").over(group_window),
            "group_total": F.sum(value).over(group_window),
        }
        return _rank_by_sorting(rows, keys, value).withColumns(totals)

    bin_key = [*keys, "_bin"]
    binned_df = rows.withColumn(
        "_bin", log_bin(value, bins_per_unit=2 * ceil(max_group_size / rows_per_task))
    )
    histogram_df = binned_df.groupBy(*bin_key).agg(
        F.count("*").alias("count"), F.sum(value).alias("sum")
    )
    cross_bin_totals = {
        "_higher": F.sum("count").over(group_window.orderBy(F.desc("_bin")))
        - F.col("count"),
        "group_rows": F.sum("count").over(group_window),
        "group_total": F.sum("sum").over(group_window),
    }
    bins_df = materialize(histogram_df.withColumns(cross_bin_totals), "rank-bins")
    rank_fn = (
        _rank_by_sorting
        if _get_max_count(bins_df) <= rows_per_task
        else _rank_distinct_values
    )
    return (
        rank_fn(binned_df, bin_key, value)
        .join(bins_df.select(*bin_key, *cross_bin_totals), bin_key)
        .withColumn("rank", F.col("rank") + F.col("_higher"))
        .select(*rows.columns, "rank", "group_rows", "group_total")
    )


def _get_max_count(counts_df: DataFrame) -> int:
    return counts_df.agg(F.max("count")).first()[0] or 0


def _rank_by_sorting(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(value))
    return rows.withColumn("rank", F.rank().over(rank_window).cast("long"))


def _rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Rank the distinct values and join the ranks back to the rows.

    This is the slower fallback for values so tightly clustered that a bin is too large for a task.
    """
    value_counts_df = rows.groupBy(*keys, value).agg(F.count("*").alias("_tied"))
    ordered_groups = OrderedGroups(
        value_counts_df.withColumn("_negated", -F.col(value)), keys, ["_negated"]
    )
    cumulative_df = (
        ordered_groups.sliced_evenly().scan(_greater=preceding_sum("_tied")).rows()
    )
    ranks_df = cumulative_df.select(*keys, value, (F.col("_greater") + 1).alias("rank"))
    return rows.join(ranks_df, [*keys, value])
