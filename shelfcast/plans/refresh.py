"""The monthly refresh: load all feeds, rebuild and test the models, and snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently
from shelfcast.domain import SALES_COLUMNS, SALES_KEY
from shelfcast.functions.categories import category_column_names
from shelfcast.ingest.load import FEEDS, load_from_catalog, get_target_table
from shelfcast.ingest.payloads import Feed
from shelfcast.models.catalog import Catalog, mark_marts_current
from shelfcast.models.marts import ADJUSTED_SAFETY_STOCK, RECOMMENDATION
from shelfcast.models.metrics import GROWTH
from shelfcast.operators.lookups import join_sales
from shelfcast.plans.model_run import ModelRun, run_models
from shelfcast.plans.steps import StepLog
from shelfcast.quality.column_tests import CORRECTED_TESTS


def refresh(
    spark: SparkSession, data_dir: str, output_dir: str, run_time: datetime
) -> ModelRun:
    """Load the payloads in ``data_dir`` into the tables in ``output_dir`` and run the models.

    The three loads run concurrently and must all complete before any model starts. Failed steps
    are retried. Restarting with the same ``run_time`` skips completed steps.
    """
    loaded_catalog = load_feeds(Catalog(spark, data_dir), output_dir, run_time)
    run_result = run_models(loaded_catalog, output_dir, run_time, CORRECTED_TESTS)
    step_log = StepLog.of_run(spark, output_dir, "models", run_time)
    step_log.run("serve", lambda: mark_marts_current(spark, output_dir))
    return run_result


def load_feeds(inputs: Catalog, output_dir: str, run_time: datetime) -> Catalog:
    """Run the pending feed loads concurrently and return a catalog backed by the loaded tables."""
    spark = inputs.spark
    step_log = StepLog.of_run(spark, output_dir, "loads", run_time)

    def run_feed_load(feed: Feed) -> tuple[str, DataFrame]:
        step_log.run(feed.name, lambda: load_from_catalog(feed, inputs, output_dir))
        return feed.target.name, get_target_table(spark, feed, output_dir).read()

    return inputs.replacing(dict(map_concurrently(spark, run_feed_load, FEEDS)))


def get_refreshed_stock_plan(run_result: ModelRun) -> DataFrame:
    """Return the run's stock plan, left-joined to the growth metrics from its snapshot."""
    plan_df = run_result.models["inventory_mart"].select(
        *SALES_KEY,
        *SALES_COLUMNS,
        "consumer_sentiment_trend",
        "temp_category",
        *category_column_names(ADJUSTED_SAFETY_STOCK),
        *category_column_names(RECOMMENDATION),
    )
    growth_df = run_result.snapshot.select(
        *SALES_KEY,
        *category_column_names(GROWTH),
        F.col("valid_from").alias("snapshot_at"),
    )
    return join_sales(plan_df, growth_df, "left")
