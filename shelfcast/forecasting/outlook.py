"""Twelve-month forecasts for active series, with prediction intervals from backtest errors."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import SALES_TEMPLATE, SALES_KEY, SERIES_KEY
from shelfcast.forecasting.series import (
    HOLDOUT_START,
    log_sales_by_month,
    positive_histories,
)
from shelfcast.functions.arrays import array_median, drop_first, let, array_add_scalar
from shelfcast.functions.dates import month_index
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.reshape import unpivot_categories
from shelfcast.sources.scratch import materialize

MIN_ACTIVE_MONTHS = 24
# Quantiles of the backtest log errors used for the point forecast and the interval bounds.
FORECAST_QUANTILES = {"lower": 0.025, "forecast": 0.5, "upper": 0.975}
# Fallback log errors for categories with no history to backtest on.
DEFAULT_ERROR_QUANTILES = {"lower": -0.35, "forecast": 0.0, "upper": 0.35}
# Added to each series' own volatility to account for market-wide fluctuations.
SHARED_VOLATILITY = 0.02


def forecast_demand_outlook(sales: DataFrame, start: date = HOLDOUT_START) -> DataFrame:
    """Forecast twelve months from ``start``, with 95 percent prediction intervals.

    A series is active in a category if it has positive sales in the month before ``start`` and in
    at least 24 months overall. Its forecast path is last year's level plus its seasonal component,
    both estimated with medians. The method is backtested from each earlier year, and the errors are
    scaled by each series' volatility (``spread``) and pooled by category and horizon. The drift and
    interval come from the median of each error quantile across years, so a single downturn doesn't
    widen all later intervals. Sales from ``start`` onward are only joined in as actuals.
    """
    paths = materialize(
        _compute_paths_and_errors(sales.where(F.col("month") < start), start), "outlook"
    )
    errors = paths.select("category", "spread", F.posexplode("errors")).selectExpr(
        "category",
        "pos DIV 12 AS years_back",
        "pos % 12 AS ahead",
        "col / spread AS error",
    )
    yearly_quantiles = exact_quantiles(
        errors, ["category", "years_back", "ahead"], "error", FORECAST_QUANTILES
    )
    # At most twelve rows per category, so this is safe to broadcast.
    horizon_quantiles = yearly_quantiles.groupBy("category", "ahead").agg(
        *(F.median(name).alias(name) for name in FORECAST_QUANTILES)
    )
    log_errors = {
        name: F.coalesce(F.col(name) * F.col("spread"), F.lit(default))
        for name, default in DEFAULT_ERROR_QUANTILES.items()
    }
    forecasts = (
        paths.select("*", F.posexplode("path").alias("ahead", "log_sales"))
        .withColumn("month", F.add_months(F.lit(start), "ahead"))
        .join(F.broadcast(horizon_quantiles), ["category", "ahead"], "left")
        .withColumns(
            {
                name: F.exp(F.col("log_sales") + log_errors[name])
                for name in FORECAST_QUANTILES
            }
        )
    )
    actuals = unpivot_categories(
        sales.where(F.col("month") >= start), SALES_KEY, actual=SALES_TEMPLATE
    )
    join_keys = [*SALES_KEY, "category"]
    return forecasts.join(actuals, join_keys, "left").select(
        *join_keys, "actual", *FORECAST_QUANTILES
    )


def _compute_paths_and_errors(prior_sales: DataFrame, start: date) -> DataFrame:
    """Compute the log forecast ``path``, ``errors`` and ``spread`` per active series and category."""
    origin = month_index(F.lit(start))
    years = F.col("years")
    is_active = (F.size("points") >= MIN_ACTIVE_MONTHS) & (
        month_index(F.array_max("points.month")) == origin - 1
    )

    def split_into_years_desc(log_sales: Column) -> Column:
        year_starts = F.sequence(
            origin - 12, F.array_min(F.map_keys(log_sales)) - 11, F.lit(-12)
        )
        return F.transform(
            year_starts,
            lambda year_start: _build_monthly_array(
                lambda month: log_sales[year_start + month]
            ),
        )

    def backtest_year(year: Column, years_back: Column) -> Column:
        return F.zip_with(
            year,
            _forecast_next_year(drop_first(years, years_back + 1)),
            lambda a, b: a - b,
        )

    return (
        positive_histories(prior_sales)
        .where(is_active)
        .withColumn(
            "years", let(log_sales_by_month(F.col("points")), split_into_years_desc)
        )
        .select(
            *SERIES_KEY,
            "category",
            _forecast_next_year(years).alias("path"),
            F.flatten(F.transform(years, backtest_year)).alias("errors"),
            _estimate_volatility(years).alias("spread"),
        )
    )


def _estimate_volatility(years: Column) -> Column:
    """Estimate volatility from the median absolute monthly change in year-over-year growth."""

    def diff(values: Column, lag: int) -> Column:
        return F.zip_with(
            drop_first(values, lag), values, lambda current, prior: current - prior
        )

    yoy_growth = let(F.flatten(F.reverse(years)), lambda log_sales: diff(log_sales, 12))
    abs_changes = F.transform(
        let(yoy_growth, lambda rates: diff(rates, 1)), lambda x: F.abs(x)
    )
    series_volatility = F.coalesce(array_median(abs_changes), F.lit(SHARED_VOLATILITY))
    return SHARED_VOLATILITY + F.least(series_volatility, F.lit(1.0))


def _forecast_next_year(years: Column) -> Column:
    """Forecast the next year's log sales from ``years``, which must be ordered latest first."""

    def center_on_median(year: Column) -> Column:
        return array_add_scalar(year, -array_median(year))

    def estimate_seasonality(centered_years: Column) -> Column:
        return _build_monthly_array(
            lambda month: F.coalesce(
                array_median(F.transform(centered_years, lambda year: year[month])),
                F.lit(0.0),
            )
        )

    def build_forecast(seasonality: Column) -> Column:
        level = array_median(
            F.zip_with(F.get(years, 0), seasonality, lambda a, b: a - b)
        )
        return array_add_scalar(seasonality, level)

    return let(
        let(F.transform(years, center_on_median), estimate_seasonality), build_forecast
    )


def _build_monthly_array(value_fn: Callable[[Column], Column]) -> Column:
    """Build a twelve-element array by applying ``value_fn`` to each month offset from 0 to 11."""
    return F.transform(F.sequence(F.lit(0), F.lit(11)), value_fn)
