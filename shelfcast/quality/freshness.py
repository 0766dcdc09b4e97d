"""Source freshness checks based on the time since the last load."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import first_match, is_true, record
from shelfcast.functions.dates import hours_between, timestamp
from shelfcast.models.catalog import Catalog
from shelfcast.quality.rules import PASS, evaluate_rules

# Dashboard freshness target: the data's age should be below this.
TARGET_HOURS = 1


@dataclass(frozen=True)
class FreshnessRule:
    """The age thresholds above which a source gets a warning or an error."""

    table: str
    warn_hours: float
    error_hours: float

    def outcome(self) -> Column:
        """Return an aggregate struct with the source's last load time and thresholds."""
        return record(
            source=F.lit(self.table),
            last_loaded_at=F.max("loaded_at"),
            warn_hours=F.lit(self.warn_hours),
            error_hours=F.lit(self.error_hours),
        )


WEATHER_FRESHNESS = FreshnessRule("weather_stats", warn_hours=12, error_hours=24)
FRESHNESS_RULES = (
    FreshnessRule("retail_sales", warn_hours=24, error_hours=48),
    FreshnessRule("macro_indicators", warn_hours=24, error_hours=48),
    WEATHER_FRESHNESS,
    FreshnessRule("business_performance", warn_hours=24, error_hours=48),
)


def check_freshness(
    tables: Catalog,
    check_times: Iterable[datetime],
    rules: Iterable[FreshnessRule] = FRESHNESS_RULES,
) -> DataFrame:
    """Return each source's age and status at each check time.

    A source that was never loaded gets the error status.
    """
    age = hours_between("last_loaded_at", "checked_at")
    status_conditions = {
        "error": age.isNull() | (age > F.col("error_hours")),
        "warn": age > F.col("warn_hours"),
    }
    return (
        evaluate_rules(tables, rules)
        .withColumn("checked_at", F.explode(F.array(*map(timestamp, check_times))))
        .select(
            "source",
            "checked_at",
            "last_loaded_at",
            age.alias("age_hours"),
            first_match(status_conditions, default=PASS).alias("status"),
            is_true(age < TARGET_HOURS).alias("meets_target"),
        )
    )
