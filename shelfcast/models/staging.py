"""Staging models that label and clean source tables without changing their grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import (
    CATEGORIES,
    SALES_TEMPLATE,
    SALES_COLUMNS,
    SALES_KEY,
    SHARE_COLUMNS,
)
from shelfcast.functions.columns import any_of, first_match
from shelfcast.operators.merge import get_latest_records
from shelfcast.operators.reshape import unpivot_categories
from shelfcast.operators.series import ECONOMY_SERIES
from shelfcast.sources.schemas import BUSINESS_PERFORMANCE

# Maps each band to its exclusive upper bound, in degrees Celsius for temperature and
# millimeters per month for precipitation. The last band is unbounded.
TEMPERATURE_BANDS = {"Very Cold": 0, "Cold": 10, "Mild": 20, "Warm": 30, "Hot": None}
PRECIPITATION_BANDS = {"Light": 50, "Moderate": 100, "Heavy": None}

# Indicators whose nulls are forward-filled from the previous period.
FILLED_INDICATORS = ("consumer_confidence", "unemployment_rate")


def has_negative_sales() -> Column:
    """Check whether any category has negative sales. Never evaluates to null."""
    return any_of(F.isnotnull(name) & (F.col(name) < 0) for name in SALES_COLUMNS)


def has_share_above_one() -> Column:
    """Check whether any category has a share above one. Never evaluates to null."""
    return any_of(F.isnotnull(name) & (F.col(name) > 1) for name in SHARE_COLUMNS)


def is_valid_sale() -> Column:
    """Check whether a sales row would be labelled 'Valid'. Supports Parquet predicate pushdown."""
    return ~has_negative_sales() & ~has_share_above_one()


def staged_sales(sales: DataFrame) -> DataFrame:
    """Label each sales row as valid or with its first failed data quality check."""
    failure_conditions = {
        "Invalid negative sales": has_negative_sales(),
        "Invalid share > 1": has_share_above_one(),
    }
    return sales.withColumn(
        "data_quality_check", first_match(failure_conditions, default="Valid")
    )


def valid_sales(sales: DataFrame) -> DataFrame:
    """Filter out rows with negative sales or a share above one."""
    return sales.where(is_valid_sale())


def positive_sales(sales: DataFrame) -> DataFrame:
    """Unpivot by category and keep rows with positive ``sales``, without validating shares."""
    return unpivot_categories(sales, SALES_KEY, sales=SALES_TEMPLATE).where(
        F.col("sales") > 0
    )


def staged_macro(macro: DataFrame) -> DataFrame:
    """Forward-fill missing confidence and unemployment values by at most one period."""
    return macro.withColumns(
        {name: ECONOMY_SERIES.filled_once(name) for name in FILLED_INDICATORS}
    )


def staged_weather(weather: DataFrame) -> DataFrame:
    """Add temperature and precipitation bands to the climate data."""
    precipitation = F.col("mean_precipitation")
    precipitation_band = F.when(precipitation == 0, "None").otherwise(
        _assign_band(precipitation, PRECIPITATION_BANDS)
    )
    return weather.withColumns(
        {
            "temp_category": _assign_band(F.col("mean_temp"), TEMPERATURE_BANDS),
            "precipitation_category": precipitation_band,
        }
    )


def _assign_band(value: Column, bands: dict[str, int | None]) -> Column:
    *bounded_bands, top_band = bands
    return first_match(
        {band: value < bands[band] for band in bounded_bands}, default=top_band
    )


def get_latest_reports(reports_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the key and measures of the latest business report for each valid key."""
    has_valid_category = F.col("category_code").isin(*CATEGORIES)
    valid_df = reports_df.where(has_valid_category).dropna(subset=["month", "state"])
    return get_latest_records(
        valid_df, BUSINESS_PERFORMANCE.key, ["loaded_at", "report_id"], measures
    )
