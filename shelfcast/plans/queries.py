"""Entry points that run the end-to-end pipelines on a directory of input tables."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently
from shelfcast.dashboards.serving import union_dashboard_results, build_serving_catalog
from shelfcast.domain import POST_LOAD_TIME, PRE_LOAD_TIME
from shelfcast.models.catalog import Catalog
from shelfcast.operators.reshape import union_all
from shelfcast.plans.backfill import backfill_sales
from shelfcast.plans.incremental import update_inventory_mart
from shelfcast.plans.model_run import run_models
from shelfcast.plans.refresh import refresh, get_refreshed_stock_plan
from shelfcast.plans.release import Release
from shelfcast.quality.column_tests import RULE_SETS
from shelfcast.quality.families import FAMILIES
from shelfcast.sources.scratch import resolve_output_dir

# Maps each quality gate to its blocking test families. Column tests are always blocking.
QUALITY_GATES = {"default": (), "strict": tuple(FAMILIES)}


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = POST_LOAD_TIME,
) -> DataFrame:
    """Load all feeds, rebuild and test the models, snapshot, and return the new stock plan."""
    return get_refreshed_stock_plan(
        refresh(spark, data_dir, resolve_output_dir(spark, output_dir), run_time)
    )


def dashboard_serving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = POST_LOAD_TIME,
) -> DataFrame:
    """Refresh the stored tables, then run the three dashboard SQL queries against them."""
    output_root = resolve_output_dir(spark, output_dir)
    refresh(spark, data_dir, output_root, run_time)
    return union_dashboard_results(build_serving_catalog(spark, output_root, data_dir))


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = POST_LOAD_TIME,
) -> DataFrame:
    """Load feeds, build models, run all tests, then apply the default and strict snapshot gates."""
    output_root = resolve_output_dir(spark, output_dir)
    release = Release.prepare(spark, data_dir, output_root, run_time)

    def apply_gate(gate: str) -> DataFrame:
        results_df = release.decide(f"{output_root}/{gate}", QUALITY_GATES[gate])
        return results_df.select(F.lit(gate).alias("gate"), "*")

    return union_all(map_concurrently(spark, apply_gate, QUALITY_GATES))


def model_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = PRE_LOAD_TIME,
) -> DataFrame:
    """Run the models once per test rule set and return each run's step summary."""
    output_root = resolve_output_dir(spark, output_dir)
    sources = Catalog(spark, data_dir)

    def run_with_rule_set(rule_set: str) -> DataFrame:
        run_result = run_models(
            sources, f"{output_root}/{rule_set}", run_time, RULE_SETS[rule_set]
        )
        return run_result.summary().select(F.lit(rule_set).alias("rule_set"), "*")

    return union_all(map_concurrently(spark, run_with_rule_set, RULE_SETS))


def sales_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Backfill the stored sales table from the payloads alone, one year at a time."""
    payloads_df = Catalog(spark, data_dir)["sales_payloads"]
    sales_df = backfill_sales(payloads_df, resolve_output_dir(spark, output_dir), years)
    return sales_df.withColumn("year", F.year("month"))


def inventory_mart_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored inventory mart for only the series affected by the sales payloads."""
    catalog = Catalog(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/inventory_mart_incremental"
    return update_inventory_mart(catalog, catalog["sales_payloads"], path)
