"""Point-in-time lookup without a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import hour_start
from shelfcast.operators.ordered import OrderedGroups, preceding_max


def join_max_as_of(
    rows: DataFrame,
    as_of_col: str,
    facts_df: DataFrame,
    known_at_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` among facts known at or before each row's ``as_of_col``.

    Both sides are reduced to distinct timestamps and unioned into one timeline, over which a
    running maximum is computed in hourly slices. This avoids a broadcast or range join between the
    inputs, and only one summary row per hour passes through a single task.
    """
    max_values_df = (
        facts_df.groupBy(F.col(known_at_col).alias("moment"))
        .agg(F.max(value).alias("fact"))
        .withColumn("is_question", F.lit(False))
    )
    as_of_times_df = rows.select(
        F.col(as_of_col).alias("moment"), F.lit(True).alias("is_question")
    )
    events_df = max_values_df.unionByName(
        as_of_times_df.distinct(), allowMissingColumns=True
    )
    timeline = OrderedGroups(
        events_df.dropna(subset="moment"), [], ["moment", "is_question"]
    )
    running_max_df = (
        timeline.sliced_by(hour_start("moment")).scan(best=preceding_max("fact")).rows()
    )
    lookup_df = running_max_df.where("is_question").select(
        F.col("moment").alias(as_of_col), F.col("best").alias(output_col)
    )
    return rows.join(lookup_df, as_of_col, "left").select(*rows.columns, output_col)
