"""Incrementally update the stored inventory mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.domain import SALES_COLUMNS, SALES_KEY, SERIES_KEY
from shelfcast.ingest.payloads import APPLY_ORDER
from shelfcast.ingest.sales import SALES_FEED
from shelfcast.models.catalog import Catalog
from shelfcast.operators.merge import get_latest_records
from shelfcast.sources.keyed import WRITTEN_IN_COLUMN, KeyedTable
from shelfcast.sources.scratch import materialize


def update_inventory_mart(
    catalog: Catalog, payloads_df: DataFrame, path: str
) -> DataFrame:
    """Apply sales payloads to the inventory mart at ``path`` and return the updated mart.

    If the mart doesn't exist, it is first built from ``catalog``. Series are independent, so only
    those with incoming records are recomputed and upserted; ``refreshed`` flags their rows. Their
    remaining months are read from the mart itself, so updates are cumulative.
    """
    mart = KeyedTable(catalog.spark, path, SALES_KEY)
    latest_df = get_latest_records(
        SALES_FEED.accepted_records(payloads_df), SALES_KEY, APPLY_ORDER, SALES_COLUMNS
    )
    updates_df, _ = run_concurrently(
        catalog.spark,
        lambda: materialize(latest_df, "revised-sales"),
        lambda: mart.create_if_missing(catalog["inventory_mart"]),
    )
    unchanged_months_df = (
        mart.read()
        .join(updates_df.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi")
        .join(updates_df, list(SALES_KEY), "left_anti")
    )
    affected_series_df = updates_df.unionByName(
        unchanged_months_df.select(*updates_df.columns)
    )
    version = mart.upsert(
        catalog.replacing({"staged_sales": affected_series_df})["inventory_mart"]
    )

    mart_df = mart.read_with_version()
    return mart_df.withColumn("refreshed", F.col(WRITTEN_IN_COLUMN) == version).drop(
        WRITTEN_IN_COLUMN
    )
