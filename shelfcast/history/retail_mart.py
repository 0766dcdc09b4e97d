"""Read-only queries over the retail mart's snapshot history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.domain import SALES_TEMPLATE, SALES_KEY
from shelfcast.functions.categories import category_column_names
from shelfcast.functions.columns import explode_structs, first_match, record
from shelfcast.functions.dates import timestamp
from shelfcast.history.snapshots import SnapshotHistory
from shelfcast.models.metrics import GROWTH, SEASONAL_INDEX

KPIS = tuple(category_column_names(SALES_TEMPLATE, GROWTH, SEASONAL_INDEX))
# KPI values within this absolute tolerance are considered equal.
KPI_TOLERANCE = 1e-9


def get_mart_history(spark: SparkSession, output_dir: str) -> SnapshotHistory:
    """Return the retail mart history in ``output_dir``, which versions every row on each run."""
    return SnapshotHistory(spark, f"{output_dir}/retail_mart_history", SALES_KEY)


def read_mart_as_of(history: SnapshotHistory, as_of_time: datetime) -> DataFrame:
    """Read the mart as of the given time. The result is empty before the first snapshot.

    Rows missing from a later snapshot still appear with their last known values.
    """
    versions_df = history.as_of(as_of_time).drop("updated_at", "valid_to")
    return versions_df.select(timestamp(as_of_time).alias("as_of"), "*")


def diff_kpis(history: SnapshotHistory, before: datetime, after: datetime) -> DataFrame:
    """Return the KPI values that were added, revised or dropped between two snapshots."""

    def read_kpis(run_time: datetime, alias: str) -> DataFrame:
        return history.opened_at(run_time).select(
            *SALES_KEY, F.struct(*KPIS).alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    change_type = first_match(
        {"added": old.isNull(), "dropped": new.isNull()}, default="revised"
    )
    unpivoted_kpis = explode_structs(
        record(
            kpi=F.lit(kpi),
            change=change_type,
            value_before=old[kpi],
            value_after=new[kpi],
        )
        for kpi in KPIS
    )
    has_null_mismatch = F.isnull("value_before") != F.isnull("value_after")
    return (
        read_kpis(before, "old")
        .join(read_kpis(after, "new"), list(SALES_KEY), "full")
        .where(~old.eqNullSafe(new))
        .select(*SALES_KEY, unpivoted_kpis)
        .withColumn("difference", F.col("value_after") - F.col("value_before"))
        .where(has_null_mismatch | (F.abs("difference") > KPI_TOLERANCE))
    )
