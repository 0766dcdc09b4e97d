"""Range checks for numeric measures."""

from collections.abc import Iterable
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import SALES_COLUMNS, SHARE_COLUMNS
from shelfcast.functions.columns import record
from shelfcast.models.catalog import Catalog
from shelfcast.quality.rules import evaluate_rules, pass_if_zero


@dataclass(frozen=True)
class RangeRule:
    """A rule that a column's values must be between ``low`` and ``high``, inclusive."""

    table: str
    column: str
    low: float = -inf
    high: float = inf

    def outcome(self) -> Column:
        """Return an aggregate struct counting non-null, below-range and above-range values."""
        value = F.col(self.column)
        return record(
            table_name=F.lit(self.table),
            column_name=F.lit(self.column),
            checked=F.count(value),
            too_low=F.count_if(value < self.low),
            too_high=F.count_if(value > self.high),
        )


# Plausible range per weather measure: (climate column, reading column, lower bound, upper bound).
_WEATHER_RANGES = (
    ("mean_temp", "temperature", -30, 45),
    ("mean_pressure", "pressure", 970, 1050),
    ("mean_humidity", "humidity", 0, 100),
    ("mean_wind", "wind", 0, 30),
    ("mean_precipitation", "precipitation", 0, 500),
    ("mean_clouds", "clouds", 0, 100),
    ("sunshine_hours_total", "sunshine_hours", 0, 400),
)

# Plausible ranges for sales, macro indicators and weather. Consumer confidence is an index; the
# other indicators are percentages.
RANGE_RULES = (
    *(RangeRule("retail_sales", name, low=0) for name in SALES_COLUMNS),
    *(RangeRule("retail_sales", name, 0, 1) for name in SHARE_COLUMNS),
    RangeRule("macro_indicators", "consumer_confidence", 0, 150),
    RangeRule("macro_indicators", "unemployment_rate", 0, 100),
    RangeRule("macro_indicators", "inflation_rate", -2, 10),
    RangeRule("macro_indicators", "gdp_growth_rate", -10, 10),
    RangeRule("macro_indicators", "federal_funds_rate", 0, 20),
    RangeRule("macro_indicators", "retail_sales", -20, 20),
    *(
        RangeRule("weather_stats", name, low, high)
        for name, _, low, high in _WEATHER_RANGES
    ),
    *(
        RangeRule("weather_readings", name, low, high)
        for _, name, low, high in _WEATHER_RANGES
    ),
)


def check_ranges(
    tables: Catalog, rules: Iterable[RangeRule] = RANGE_RULES
) -> DataFrame:
    """Count out-of-range values per rule. Rows are counted as stored, without deduplication."""
    violation_count = F.col("too_low") + F.col("too_high")
    return evaluate_rules(tables, rules).withColumn(
        "status", pass_if_zero(violation_count)
    )
