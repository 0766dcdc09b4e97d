"""Not-null and accepted-values tests that gate a model run."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import SALES_COLUMNS, SHARE_COLUMNS
from shelfcast.functions.categories import category_column_names
from shelfcast.functions.columns import record
from shelfcast.models.catalog import Catalog
from shelfcast.models.features import TARGET
from shelfcast.models.marts import RECOMMENDATION, RECOMMENDATIONS
from shelfcast.models.staging import TEMPERATURE_BANDS
from shelfcast.quality.rules import evaluate_rules, pass_if_zero


@dataclass(frozen=True)
class ColumnTest:
    """A test on a source or model column: accepted-values if ``accepted`` is set, else not-null."""

    table: str
    column: str
    accepted: tuple[str, ...] | None = None

    def outcome(self) -> Column:
        """Return an aggregate struct with the test's metadata and failing row count.

        Nulls never fail an accepted-values test.
        """
        value = F.col(self.column)
        if self.accepted is None:
            test_type, is_invalid = "not_null", value.isNull()
        else:
            test_type = "accepted_values"
            is_invalid = ~value.isin(*self.accepted)
        return record(
            subject=F.lit(self.table),
            column_name=F.lit(self.column),
            test=F.lit(test_type),
            failures=F.count_if(is_invalid),
        )


def not_null(table: str, *columns: str) -> list[ColumnTest]:
    """Build a not-null test for each column."""
    return [ColumnTest(table, column) for column in columns]


_COMMON_TESTS = (
    *not_null("retail_sales", "month", "state"),
    *not_null("macro_indicators", "month"),
    *not_null("weather_stats", "state", "month", "mean_temp"),
    *not_null("staged_sales", "month", "state", *SALES_COLUMNS, *SHARE_COLUMNS),
    *not_null("staged_weather", "state", "month", "mean_temp", "mean_precipitation"),
    *not_null("retail_metrics", "month", "state", *SALES_COLUMNS),
    *not_null("retail_mart", "state", *SALES_COLUMNS),
    *not_null("inventory_mart", "month", "state"),
    *not_null("forecast_features", "month", "state", *category_column_names(TARGET)),
    *(
        ColumnTest("inventory_mart", column, RECOMMENDATIONS)
        for column in category_column_names(RECOMMENDATION)
    ),
)

# The tests as originally declared. The two accepted-values lists for weather don't cover the
# staging output (months aren't zero-padded, only three of five bands), so they fail on valid data.
DECLARED_TESTS = (
    *_COMMON_TESTS,
    *not_null("business_performance", "month", "state"),
    ColumnTest("staged_weather", "month", tuple(str(month) for month in range(1, 13))),
    ColumnTest("staged_weather", "temp_category", ("Cold", "Mild", "Hot")),
)

# The tests that gate the monthly refresh. Both accepted-values lists are corrected, and only
# tables that models read are tested.
CORRECTED_TESTS = (
    *_COMMON_TESTS,
    ColumnTest(
        "staged_weather", "month", tuple(f"{month:02d}" for month in range(1, 13))
    ),
    ColumnTest("staged_weather", "temp_category", tuple(TEMPERATURE_BANDS)),
)

RULE_SETS = {"declared": DECLARED_TESTS, "corrected": CORRECTED_TESTS}


def run_column_tests(tables: Catalog, tests: Iterable[ColumnTest]) -> DataFrame:
    """Return each test's failing row count and status. A failure doesn't stop other tests."""
    return evaluate_rules(tables, tests).withColumn("status", pass_if_zero("failures"))
