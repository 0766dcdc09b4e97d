"""Load jobs that quarantine invalid payloads and upsert the valid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently, run_concurrently
from shelfcast.ingest.macro import MACRO_FEED
from shelfcast.ingest.payloads import Feed, rejected
from shelfcast.ingest.sales import SALES_FEED
from shelfcast.ingest.weather import WEATHER_FEED
from shelfcast.models.catalog import Catalog
from shelfcast.sources.literals import create_literal_table
from shelfcast.sources.readers import has_source, read_source
from shelfcast.sources.scratch import cached, materialize
from shelfcast.sources.stored import StoredTable

FEEDS = (SALES_FEED, MACRO_FEED, WEATHER_FEED)


def get_target_table(spark: SparkSession, feed: Feed, output_dir: str) -> StoredTable:
    """Return the stored table that the feed is loaded into."""
    return StoredTable(spark, f"{output_dir}/{feed.target.name}", feed.partitioning())


def get_quarantine_path(feed: Feed, output_dir: str) -> str:
    """Return the storage path for the feed's rejected payloads."""
    return f"{output_dir}/rejected_{feed.payloads.name}"


def get_validation_results(feed: Feed, payloads_df: DataFrame) -> DataFrame:
    """Validate the payloads, retaining the body only for those that will be quarantined."""
    return feed.inspect(payloads_df).withColumn(
        "body", F.when(F.isnotnull("reason"), F.col("body"))
    )


def load_feed(
    feed: Feed,
    payloads_df: DataFrame,
    output_dir: str,
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert the accepted payloads into the feed's target table and return its contents.

    A missing table is created in a single write from the changes and ``initial_df``, which
    defaults to ``read_initial_rows``. Rejected payloads are quarantined before the table changes.
    Only affected partitions are rewritten, in one atomic commit, so a failed load leaves the
    table unchanged. Loading is idempotent.
    """
    spark = payloads_df.sparkSession
    quarantine = StoredTable(spark, get_quarantine_path(feed, output_dir))
    with cached(get_validation_results(feed, payloads_df)) as validation_df:
        changes_df, _ = run_concurrently(
            spark,
            lambda: feed.changes(feed.flatten(validation_df)),
            lambda: _quarantine_rejects(rejected(validation_df), quarantine),
        )

    table = get_target_table(spark, feed, output_dir)
    if not table.exists():
        seed_df = (
            read_initial_rows(spark, feed, output_dir)
            if initial_df is None
            else initial_df
        )
        table.append(feed.apply(feed.target.conform(seed_df), changes_df))
    elif partitions := table.partitions_of(changes_df):
        table.replace_partitions(
            feed.apply(table.read(partitions), changes_df), partitions
        )
    return table.read()


def read_initial_rows(spark: SparkSession, feed: Feed, data_dir: str) -> DataFrame:
    """Read the feed's source table from ``data_dir``, or return an empty DataFrame if missing.

    A stored table in the same directory would shadow these source rows.
    """
    if has_source(spark, data_dir, feed.target):
        return read_source(spark, data_dir, feed.target)
    return create_literal_table(spark, [], feed.target.schema)


def load_from_catalog(feed: Feed, catalog: Catalog, output_dir: str) -> DataFrame:
    """Load the catalog's payloads into a target table seeded from the catalog's source table."""
    return load_feed(
        feed, catalog[feed.payloads.name], output_dir, catalog[feed.target.name]
    )


def get_pending_changes(feed: Feed, catalog: Catalog) -> DataFrame:
    """Return the rows that loading the catalog's payloads would upsert."""
    return feed.changes(feed.accepted_records(catalog[feed.payloads.name]))


def preview_load(feed: Feed, catalog: Catalog) -> DataFrame:
    """Dry-run the feed's load and return the resulting source table."""
    return feed.apply(catalog[feed.target.name], get_pending_changes(feed, catalog))


def preview_all_loads(catalog: Catalog) -> Catalog:
    """Dry-run all three loads and return the resulting catalog. No stored table is modified."""

    def preview_feed(feed: Feed) -> tuple[str, DataFrame]:
        df = preview_load(feed, catalog)
        # Materialize the small lookup tables so that Spark has accurate size estimates.
        return feed.target.name, (
            df if feed is SALES_FEED else materialize(df, feed.name)
        )

    return catalog.replacing(dict(map_concurrently(catalog.spark, preview_feed, FEEDS)))


def _quarantine_rejects(rejected_df: DataFrame, table: StoredTable) -> None:
    """Append the rejected payloads that are not already in the quarantine table."""
    if table.exists():
        new_rejects_df = rejected_df.join(
            table.read(), ["payload_id", "fetched_at"], "left_anti"
        )
        rejected_df = new_rejects_df.select(*rejected_df.columns)
    table.append(rejected_df)
