"""Combine all data quality suites into one report of ``family``, ``test`` and ``failures``."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.catalog import Catalog
from shelfcast.operators.reshape import union_all
from shelfcast.quality.column_tests import CORRECTED_TESTS, run_column_tests
from shelfcast.quality.keys import check_relationships, check_unique_keys
from shelfcast.quality.ranges import check_ranges
from shelfcast.quality.reports import count_rule_violations


class CheckSuite(NamedTuple):
    """A report function, the columns that identify a test, and the failure count columns to sum."""

    report: Callable[[Catalog], DataFrame]
    names: tuple[str, ...]
    failures: tuple[str, ...]


COLUMN_FAMILY = "column"
FAMILIES = {
    COLUMN_FAMILY: CheckSuite(
        lambda tables: run_column_tests(tables, CORRECTED_TESTS),
        ("subject", "column_name", "test"),
        ("failures",),
    ),
    "unique": CheckSuite(check_unique_keys, ("table_name",), ("repeated_keys",)),
    "relationship": CheckSuite(
        check_relationships, ("child", "parent"), ("orphan_rows",)
    ),
    "range": CheckSuite(
        check_ranges, ("table_name", "column_name"), ("too_low", "too_high")
    ),
    "business": CheckSuite(
        lambda tables: count_rule_violations(tables["business_performance"]),
        ("rule",),
        ("reports",),
    ),
}


def count_test_failures(tables: Catalog) -> DataFrame:
    """Return the failure count of every test in every suite. A failure doesn't stop other tests."""
    return union_all(
        suite.report(tables).select(
            F.lit(name).alias("family"),
            F.concat_ws(".", *suite.names).alias("test"),
            sum(map(F.col, suite.failures)).alias("failures"),
        )
        for name, suite in FAMILIES.items()
    )
