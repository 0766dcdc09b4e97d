"""Entry points for the history jobs, which read from a directory of input tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.domain import POST_LOAD_TIME, PRE_LOAD_TIME, SALES_KEY
from shelfcast.history.point_in_time import get_confidence_as_of_issue
from shelfcast.history.retail_mart import diff_kpis, read_mart_as_of, get_mart_history
from shelfcast.history.snapshots import SnapshotHistory
from shelfcast.history.sources import SourceHistory
from shelfcast.ingest.load import preview_all_loads
from shelfcast.ingest.macro import MACRO_FEED
from shelfcast.ingest.sales import SALES_FEED
from shelfcast.ingest.weather import WEATHER_FEED
from shelfcast.models.catalog import Catalog
from shelfcast.operators.reshape import union_all
from shelfcast.sources.scratch import resolve_output_dir

# As-of times before the first snapshot, between the two snapshots, and at the second snapshot.
DEFAULT_READ_TIMES = (datetime(2025, 2, 1), datetime(2025, 3, 15, 12), POST_LOAD_TIME)


def retail_mart_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the retail mart before and after the loads, versioning every row each time."""
    return _build_snapshot_history(spark, data_dir, output_dir).read()


def retail_mart_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moments: Sequence[datetime] = DEFAULT_READ_TIMES,
) -> DataFrame:
    """Snapshot the retail mart before and after the loads, then read it as of each timestamp."""
    history = _build_snapshot_history(spark, data_dir, output_dir)
    return union_all(read_mart_as_of(history, as_of_time) for as_of_time in moments)


def kpi_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the retail mart before and after the loads, then return the KPIs that changed."""
    return diff_kpis(
        _build_snapshot_history(spark, data_dir, output_dir),
        PRE_LOAD_TIME,
        POST_LOAD_TIME,
    )


def retail_mart_change_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the retail mart before and after the loads, versioning only rows that changed."""
    path = f"{resolve_output_dir(spark, output_dir)}/retail_mart_changes"
    history = SnapshotHistory(spark, path, SALES_KEY, changes_only=True)
    return _snapshot_before_and_after_loads(Catalog(spark, data_dir), history).read()


def sales_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of every sales row, seeded from the sales table."""
    catalog = Catalog(spark, data_dir)
    history = SourceHistory(spark, SALES_FEED, resolve_output_dir(spark, output_dir))
    history.record(catalog["sales_payloads"], initial=catalog["retail_sales"])
    return history.read()


def macro_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every published version of each month's indicators."""
    history = SourceHistory(spark, MACRO_FEED, resolve_output_dir(spark, output_dir))
    history.record(Catalog(spark, data_dir)["macro_payloads"])
    return history.read()


def weather_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of each state's monthly climate, seeded from the climate table."""
    catalog = Catalog(spark, data_dir)
    history = SourceHistory(spark, WEATHER_FEED, resolve_output_dir(spark, output_dir))
    history.record(catalog["weather_payloads"], initial=catalog["weather_stats"])
    return history.read()


def macro_known_at_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer confidence as of each forecast's issue time."""
    catalog = Catalog(spark, data_dir)
    records_df = MACRO_FEED.accepted_records(catalog["macro_payloads"])
    return get_confidence_as_of_issue(
        catalog["forecast_log"], records_df, catalog["macro_indicators"]
    )


def _build_snapshot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> SnapshotHistory:
    history = get_mart_history(spark, resolve_output_dir(spark, output_dir))
    return _snapshot_before_and_after_loads(Catalog(spark, data_dir), history)


def _snapshot_before_and_after_loads(
    catalog: Catalog, history: SnapshotHistory
) -> SnapshotHistory:
    if history.exists() and not history.opened_at(POST_LOAD_TIME).isEmpty():
        return history
    _, post_load_df = run_concurrently(
        catalog.spark,
        lambda: history.record(catalog["retail_mart"], PRE_LOAD_TIME),
        lambda: preview_all_loads(catalog)["retail_mart"],
    )
    history.record(post_load_df, POST_LOAD_TIME)
    return history
