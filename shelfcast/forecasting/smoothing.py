"""Exponential smoothing forecasts, computed with array aggregations over each monthly series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import SERIES_KEY
from shelfcast.forecasting.series import log_sales_by_month, positive_histories
from shelfcast.functions.arrays import array_sum, drop_first
from shelfcast.functions.columns import record
from shelfcast.functions.dates import month_index

ALPHAS = [tenths / 10 for tenths in range(1, 10)]
MIN_SMOOTHING_POINTS = 3

# Holt-Winters smoothing parameters: the fraction of each error applied to level, trend and season.
LEVEL_GAIN = 0.3
TREND_GAIN = 0.01
SEASON_GAIN = 0.15


def smoothing_forecast(sales_df: DataFrame) -> DataFrame:
    """Forecast each series' next month using the alpha with the lowest in-sample squared error."""
    values = F.col("values")

    def fit_with_alpha(alpha: Column) -> Column:
        def update_state(state: Column, value: Column) -> Column:
            error = value - state["level"]
            sse = state["squares"] + error * error
            return record(squares=sse, level=state["level"] + alpha * error)

        def finalize_state(state: Column) -> Column:
            return record(squares=state["squares"], alpha=alpha, level=state["level"])

        initial_state = record(squares=F.lit(0.0), level=values[0])
        return F.aggregate(
            drop_first(values), initial_state, update_state, finalize_state
        )

    num_points = F.size("points")
    return (
        positive_histories(sales_df)
        .where(num_points >= MIN_SMOOTHING_POINTS)
        .withColumn("values", F.col("points.sales"))
        .withColumn("best", F.array_min(F.transform(F.lit(ALPHAS), fit_with_alpha)))
        .select(
            *SERIES_KEY,
            "category",
            num_points.cast("long").alias("points"),
            F.array_max("points.month").alias("last_month"),
            "best.alpha",
            F.col("best.level").alias("forecast"),
            F.sqrt(F.col("best.squares") / (num_points - 1)).alias("rmse"),
        )
    )


def seasonal_smoothing_forecast(sales_df: DataFrame) -> DataFrame:
    """Forecast the next twelve months with additive Holt-Winters smoothing of log sales.

    Initialization requires a complete first year. Later months without sales count as zero error.
    """
    log_sales = F.col("logs")
    first_year = F.slice("logs", 1, 12)
    month_range = F.sequence(
        month_index(F.array_min("points.month")), month_index("last_month")
    )
    initial_state = record(
        level="start_level",
        trend=F.lit(0.0),
        seasons=F.transform(first_year, lambda value: value - F.col("start_level")),
    )
    log_forecast = (
        F.col("fit.level") + F.col("horizon") * F.col("fit.trend") + F.col("season")
    )
    return (
        positive_histories(sales_df)
        .where(F.get("points.month", 11) == F.add_months(F.get("points.month", 0), 11))
        .withColumn("last_month", F.array_max("points.month"))
        .withColumn("by_month", log_sales_by_month(F.col("points")))
        .withColumn(
            "logs", F.transform(month_range, lambda month: F.col("by_month")[month])
        )
        .withColumn("start_level", array_sum(first_year) / 12)
        .withColumn(
            "fit",
            F.aggregate(
                drop_first(log_sales, 12), initial_state, _update_holt_winters_state
            ),
        )
        .select("*", F.posexplode("fit.seasons").alias("offset", "season"))
        .withColumn("horizon", F.col("offset") + 1)
        .select(
            *SERIES_KEY,
            "category",
            "horizon",
            F.add_months("last_month", "horizon").alias("month"),
            F.exp(log_forecast).alias("forecast"),
        )
    )


def _update_holt_winters_state(fit: Column, observed: Column) -> Column:
    """Advance the state by one month. ``seasons`` is a queue with the next month at its head."""
    level = fit["level"]
    trend = fit["trend"]
    seasons = fit["seasons"]
    error = F.coalesce(observed - (level + trend + seasons[0]), F.lit(0.0))
    return record(
        level=level + trend + LEVEL_GAIN * error,
        trend=trend + TREND_GAIN * error,
        seasons=F.concat(
            drop_first(seasons), F.array(seasons[0] + SEASON_GAIN * error)
        ),
    )
