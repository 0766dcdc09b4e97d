"""Data quality queries over a directory of input tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.domain import SALES_COLUMNS, SALES_KEY
from shelfcast.models.catalog import Catalog
from shelfcast.quality import sales
from shelfcast.quality.column_tests import (
    CORRECTED_TESTS,
    DECLARED_TESTS,
    run_column_tests,
)
from shelfcast.quality.freshness import check_freshness
from shelfcast.quality.keys import check_relationships, check_unique_keys
from shelfcast.quality.ranges import check_ranges
from shelfcast.quality.reports import find_rule_violations
from shelfcast.sources.scratch import resolve_output_dir
from shelfcast.sources.stored import publish

DEFAULT_CHECK_TIMES = (
    datetime(2025, 2, 5, 9),
    datetime(2025, 2, 6),
    datetime(2025, 2, 6, 12),
)


def declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared not-null and accepted-values tests on sources and models."""
    return run_column_tests(Catalog(spark, data_dir), DECLARED_TESTS)


def corrected_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tests that gate the monthly refresh, without running the refresh."""
    return run_column_tests(Catalog(spark, data_dir), CORRECTED_TESTS)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    check_times: Sequence[datetime] = DEFAULT_CHECK_TIMES,
) -> DataFrame:
    """Return the age and freshness status of each source at each check time."""
    return check_freshness(Catalog(spark, data_dir), check_times)


def unique_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's business key is unique, counting duplicate and conflicting keys."""
    return check_unique_keys(Catalog(spark, data_dir))


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting child rows with no matching parent row."""
    return check_relationships(Catalog(spark, data_dir))


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales, indicator and weather values outside their plausible ranges."""
    return check_ranges(Catalog(spark, data_dir))


def business_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business reports that violate a consistency rule."""
    return find_rule_violations(Catalog(spark, data_dir)["business_performance"])


def sales_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined sales to separate tables, and return the quarantined rows."""
    target_dir = resolve_output_dir(spark, output_dir)
    valid_df, invalid_df = sales.split_sales(Catalog(spark, data_dir)["retail_sales"])
    _, quarantined_df = run_concurrently(
        spark,
        lambda: publish(valid_df, f"{target_dir}/clean_sales"),
        lambda: publish(invalid_df, f"{target_dir}/quarantined_sales"),
    )
    return quarantined_df.select(*SALES_KEY, *SALES_COLUMNS, *sales.QUARANTINE_FLAGS)


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales values that are outliers within their time series."""
    return sales.sales_outliers(Catalog(spark, data_dir)["retail_sales"])
