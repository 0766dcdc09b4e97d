"""Forecast accuracy datasets that compare retailers' logged forecasts with actual sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import (
    FORECAST_TEMPLATE,
    MAPE_TARGET,
    SALES_TEMPLATE,
    SALES_KEY,
    SERIES_KEY,
)
from shelfcast.functions.arithmetic import percentage_error, positive
from shelfcast.functions.categories import column_for_category, per_category
from shelfcast.functions.columns import is_true, alias_columns
from shelfcast.models.accuracy import ACTUAL_SALES, PERCENTAGE_ERROR
from shelfcast.operators.lookups import join_sales
from shelfcast.operators.quantiles import approximate_quantiles
from shelfcast.operators.reshape import unpivot_categories

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ERROR_QUANTILE_RANK_ERROR = 0.001
MIN_CHAMPION_FORECASTS = 3


def _mape_aggregates() -> list[Column]:
    """Build per-category mean absolute percentage error aggregates for the accuracy model."""
    return alias_columns(per_category("mape_{}", F.avg, PERCENTAGE_ERROR))


def compute_mape_by(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each category's MAPE grouped by ``keys``, weighting all forecasts equally."""
    return metrics.groupBy(*keys).agg(*_mape_aggregates())


def mape_by_category(metrics: DataFrame) -> DataFrame:
    """Check each category's overall MAPE against the target. Categories with no forecasts fail."""
    totals = metrics.agg(
        *_mape_aggregates(),
        *alias_columns(per_category("n_{}", F.count, PERCENTAGE_ERROR))
    )
    category_mape = unpivot_categories(totals, [], forecasts="n_{}", mape="mape_{}")
    return category_mape.withColumn(
        "meets_target", is_true(F.col("mape") < MAPE_TARGET)
    )


def get_scored_forecasts(metrics: DataFrame) -> DataFrame:
    """Return one row per forecast and category with a non-null error, normalizing ``model``."""
    model_name = F.lower(F.trim("model_name"))
    return unpivot_categories(
        metrics.withColumn(
            "model", F.when(model_name != "", model_name).otherwise("unknown")
        ),
        [*SALES_KEY, "model", "horizon"],
        forecast=FORECAST_TEMPLATE,
        actual=ACTUAL_SALES,
        ape=PERCENTAGE_ERROR,
    ).where(F.isnotnull("ape"))


def compute_error_by_horizon(metrics: DataFrame) -> DataFrame:
    """Compute MAPE, bias and RMSE by model, category and forecast horizon in months."""
    error = F.col("forecast") - F.col("actual")
    return (
        get_scored_forecasts(metrics)
        .groupBy("model", "horizon", "category")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg("ape").alias("mape"),
            (100 * F.sum(error) / F.sum("actual")).alias("bias_pct"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def compute_error_quantiles(metrics: DataFrame) -> DataFrame:
    """Estimate percentage error quantiles per month and category using mergeable sketches."""
    quantiles = approximate_quantiles("ape", ERROR_QUANTILES, ERROR_QUANTILE_RANK_ERROR)
    errors = get_scored_forecasts(metrics)
    return errors.groupBy("month", "category").agg(
        F.count("*").alias("forecasts"), *quantiles
    )


def select_champion_models(metrics: DataFrame) -> DataFrame:
    """Select the model with the lowest MAPE per series and category, breaking ties by name.

    Only forecasts issued before the target month are considered.
    """
    candidates = (
        get_scored_forecasts(metrics.where(F.col("horizon") > 0))
        .groupBy(*SERIES_KEY, "category", "model")
        .agg(F.avg("ape").alias("mape"), F.count("*").alias("forecasts"))
        .where(F.col("forecasts") >= MIN_CHAMPION_FORECASTS)
    )
    # Round MAPE so that floating-point summation order doesn't decide ties between models.
    best = F.min_by(
        F.struct("model", "mape", "forecasts"), F.struct(F.round("mape", 10), "model")
    )
    return (
        candidates.groupBy(*SERIES_KEY, "category")
        .agg(best.alias("best"), F.count("*").alias("candidates"))
        .select(*SERIES_KEY, "category", "best.*", "candidates")
    )


def compute_forecast_value_added(metrics: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each model's MAPE improvement over a seasonal naive baseline (same month last year).

    Both are scored on the same rows: forecasts issued before the target month whose series had
    positive sales a year earlier.
    """
    prior_year_sales = sales.withColumn("month", F.add_months("month", 12))
    naive_forecast = positive(column_for_category("category", SALES_TEMPLATE))
    return (
        join_sales(
            get_scored_forecasts(metrics.where(F.col("horizon") > 0)), prior_year_sales
        )
        .withColumn("naive_ape", percentage_error("actual", naive_forecast))
        .where(F.isnotnull("naive_ape"))
        .groupBy("model", "category")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg("ape").alias("mape"),
            F.avg("naive_ape").alias("naive_mape"),
        )
        .withColumn("value_added", F.col("naive_mape") - F.col("mape"))
    )


def compare_forecasts_to_actuals(
    forecast_log: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compare forecast and actual sales per retailer, month and category.

    Uses each state's latest non-null forecast issued before the target month.
    """

    def get_latest_non_null(value: Column) -> Column:
        return F.max_by(
            value, F.when(value.isNotNull(), F.struct("issued_at", "forecast_id"))
        )

    issued_before_month = F.col("issued_at").cast("date") < F.col("month")
    latest_forecasts = (
        forecast_log.where(issued_before_month & F.isnotnull("state"))
        .groupBy(*SALES_KEY)
        .agg(
            *alias_columns(
                per_category(FORECAST_TEMPLATE, get_latest_non_null, FORECAST_TEMPLATE)
            )
        )
    )
    joined = join_sales(latest_forecasts, sales, "left")
    return (
        unpivot_categories(
            joined,
            ["retailer_id", "month"],
            forecast=FORECAST_TEMPLATE,
            actual=SALES_TEMPLATE,
        )
        .where(F.isnotnull("forecast"))
        .groupBy("retailer_id", "month", "category")
        .agg(
            F.count("*").alias("states"),
            F.sum("forecast").alias("forecast_sales"),
            F.count("actual").alias("matched_states"),
            F.sum(F.when(F.isnotnull("actual"), F.col("forecast"))).alias(
                "matched_forecast_sales"
            ),
            F.sum("actual").alias("actual_sales"),
        )
    )
