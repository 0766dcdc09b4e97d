"""Intermediate models for macroeconomic trends and indicator bands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import HEADLINE_INDICATORS, INDICATORS
from shelfcast.functions.columns import explode_structs, first_match, record
from shelfcast.operators.series import ECONOMY_SERIES

# Trend lookback, in rows. The rolling means also include the current row.
TREND_ROWS = 3

# Per indicator: (low label, middle range lower bound, middle range upper bound, high label).
INDICATOR_BANDS = {
    "consumer_confidence": ("Negative", 100, 100, "Positive"),
    "unemployment_rate": ("Low", 5, 10, "High"),
    "inflation_rate": ("Low", 3, 5, "High"),
    "gdp_growth_rate": ("Contraction", 0, 2, "Strong"),
    "federal_funds_rate": ("Low", 2, 5, "High"),
    "retail_sales": ("Decline", 0, 5, "Strong"),
}
# Indicators with no band defined for negative values.
ZERO_BASED_INDICATORS = ("inflation_rate", "federal_funds_rate")


def macro_trends(staged_macro: DataFrame) -> DataFrame:
    """Compute rolling means of confidence and unemployment, and the consumer sentiment trend."""
    confidence = F.col("consumer_confidence")
    lagged_confidence = ECONOMY_SERIES.previous(confidence, TREND_ROWS)
    trend_conditions = {
        "Improving": confidence > lagged_confidence,
        "Declining": confidence < lagged_confidence,
    }
    window_size = TREND_ROWS + 1
    return staged_macro.select(
        "month",
        *HEADLINE_INDICATORS,
        ECONOMY_SERIES.moving_mean(confidence, window_size).alias("confidence_3m_avg"),
        ECONOMY_SERIES.moving_mean("unemployment_rate", window_size).alias(
            "unemployment_3m_avg"
        ),
        first_match(trend_conditions, default="Stable").alias(
            "consumer_sentiment_trend"
        ),
    )


def macro_bands(macro: DataFrame) -> DataFrame:
    """Unpivot to one row per month and indicator with its raw value and band (null if none applies)."""
    records = [
        record(indicator=F.lit(name), value=name, band=_indicator_band(name))
        for name in INDICATORS
    ]
    return macro.select("month", explode_structs(records))


def _indicator_band(indicator: str) -> Column:
    value = F.col(indicator)
    low_label, lower_bound, upper_bound, high_label = INDICATOR_BANDS[indicator]
    bands = {low_label: value < lower_bound, high_label: value > upper_bound}
    if lower_bound < upper_bound:
        bands["Moderate"] = value.between(lower_bound, upper_bound)
    if indicator in ZERO_BASED_INDICATORS:
        bands[low_label] &= value >= 0
    return first_match(bands)
