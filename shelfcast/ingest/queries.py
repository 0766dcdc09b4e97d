"""Ingestion jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.ingest import gate, revisions
from shelfcast.ingest.load import load_from_catalog
from shelfcast.ingest.macro import MACRO_FEED
from shelfcast.ingest.payloads import Feed
from shelfcast.ingest.sales import SALES_FEED
from shelfcast.ingest.weather import WEATHER_FEED
from shelfcast.models.catalog import Catalog
from shelfcast.sources.scratch import resolve_output_dir


def sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales payloads into the stored sales table."""
    return load_from_catalog(
        SALES_FEED, Catalog(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def macro_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the indicator payloads into the stored indicator table."""
    return load_from_catalog(
        MACRO_FEED, Catalog(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def weather_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the climate payloads into the stored climate table."""
    catalog = Catalog(spark, data_dir)
    return load_from_catalog(
        WEATHER_FEED, catalog, resolve_output_dir(spark, output_dir)
    )


def load_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the payloads of all three feeds without loading them, and quarantine invalid ones."""
    return gate.validate_payloads(
        Catalog(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows added and revised by the sales payloads, per month and category."""
    catalog = Catalog(spark, data_dir)
    records_df = SALES_FEED.accepted_records(catalog["sales_payloads"])
    return revisions.sales_revisions(catalog["retail_sales"], records_df)


def macro_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each month's indicators were revised after their first publication."""
    records_df = MACRO_FEED.accepted_records(Catalog(spark, data_dir)["macro_payloads"])
    return revisions.compute_indicator_revisions(records_df)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload, duplicate and record counts and acceptance rate per feed and fetch month."""
    return gate.feed_health(Catalog(spark, data_dir))


def flat_sales_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted sales payload to one row per month and state."""
    return _flatten_payloads(spark, data_dir, SALES_FEED)


def flat_macro_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted indicator payload to one row per month, with six fixed columns."""
    return _flatten_payloads(spark, data_dir, MACRO_FEED)


def flat_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each accepted climate payload to one row per state and month of the year."""
    return _flatten_payloads(spark, data_dir, WEATHER_FEED)


def _flatten_payloads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return feed.statements(Catalog(spark, data_dir)[feed.payloads.name])
