"""Validate the payloads of all feeds without reading or modifying any target table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import fraction_where
from shelfcast.functions.dates import month_start
from shelfcast.ingest.load import FEEDS, get_validation_results
from shelfcast.ingest.payloads import Feed, rejected
from shelfcast.models.catalog import Catalog
from shelfcast.operators.reshape import union_all
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored import publish


def validate_payloads(catalog: Catalog, output_dir: str) -> DataFrame:
    """Return the validation result for each payload and quarantine the rejected ones."""
    deliveries_df = materialize(_validate_deliveries(catalog), "verdicts")
    publish(rejected(deliveries_df), f"{output_dir}/rejected_payloads")
    return _deduplicate_deliveries(deliveries_df).select(
        "feed", "payload_id", "deliveries", "accepted", "records", "reason"
    )


def feed_health(catalog: Catalog) -> DataFrame:
    """Compute payload, duplicate and record counts and acceptance rate per feed and fetch month."""
    return (
        _deduplicate_deliveries(_validate_deliveries(catalog))
        .groupBy("feed", month_start("fetched_at").alias("month"))
        .agg(
            F.count("*").alias("payloads"),
            F.sum(F.col("deliveries") - 1).alias("repeats"),
            fraction_where(F.col("accepted")).alias("accepted_rate"),
            F.sum("records").alias("records"),
        )
    )


def _validate_deliveries(catalog: Catalog) -> DataFrame:
    def validate_feed(feed: Feed) -> DataFrame:
        record_count = F.coalesce(F.array_size("records"), F.lit(0)).cast("long")
        validation_df = get_validation_results(feed, catalog[feed.payloads.name])
        return validation_df.withColumns(
            {"feed": F.lit(feed.name), "records": record_count}
        )

    return union_all(map(validate_feed, FEEDS), fill_missing=True)


def _deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return (
        deliveries_df.groupBy("feed", "payload_id", "fetched_at", "records", "reason")
        .agg(F.count("*").alias("deliveries"))
        .withColumn("accepted", F.isnull("reason"))
    )
