"""Entry points that run the forecasts and fit the models on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.domain import NEXT_MONTH
from shelfcast.forecasting import (
    baselines,
    demand,
    market_index,
    outlook,
    seasonality,
    smoothing,
    stockouts,
    trends,
)
from shelfcast.models.catalog import Catalog
from shelfcast.sources.scratch import resolve_output_dir
from shelfcast.sources.stored import publish


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three naive forecasts and return their errors by year and category."""
    return baselines.baseline_backtest(Catalog(spark, data_dir)["retail_sales"])


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next month by exponential smoothing with a tuned smoothing factor."""
    return smoothing.smoothing_forecast(Catalog(spark, data_dir)["retail_sales"])


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next twelve months with Holt-Winters smoothing."""
    return smoothing.seasonal_smoothing_forecast(
        Catalog(spark, data_dir)["retail_sales"]
    )


def series_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth trend for each series and category."""
    return trends.fit_series_trends(Catalog(spark, data_dir)["retail_sales"])


def macro_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sensitivity of each state's sales to confidence, unemployment and inflation."""
    tables = Catalog(spark, data_dir)
    return trends.fit_macro_sensitivity(tables["retail_sales"], tables["staged_macro"])


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a market sales index that is robust to openings, closings and missing months."""
    return market_index.compute_like_for_like_index(
        Catalog(spark, data_dir)["retail_sales"]
    )


def seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve detrended seasonal factors per series and category."""
    return seasonality.seasonal_profiles(Catalog(spark, data_dir)["retail_sales"])


def seasonal_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the series by seasonal profile and publish the cluster centroids."""
    profiles = seasonal_profiles(spark, data_dir)
    return seasonality.cluster_seasonal_profiles(
        profiles, resolve_output_dir(spark, output_dir)
    )


def demand_outlook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a twelve-month forecast with 95 percent prediction intervals per active series."""
    forecasts = outlook.forecast_demand_outlook(
        Catalog(spark, data_dir)["retail_sales"]
    )
    return publish(forecasts, f"{resolve_output_dir(spark, output_dir)}/demand_outlook")


def stockout_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a next-month stockout model, and predict probabilities for holdout reports."""
    reports = Catalog(spark, data_dir)["business_performance"]
    path = f"{resolve_output_dir(spark, output_dir)}/stockout_model"
    return stockouts.predict_stockouts(reports, path)
