"""Query entry points that build models from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import (
    accuracy,
    economy,
    features,
    marts,
    metrics,
    shares,
    weather,
)
from shelfcast.models.catalog import Catalog
from shelfcast.sources.scratch import resolve_output_dir


def staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales row, labelled as valid or invalid."""
    return Catalog(spark, data_dir)["staged_sales"]


def staged_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return macro indicators with confidence and unemployment forward-filled by one period."""
    return Catalog(spark, data_dir)["staged_macro"]


def staged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return climate data with temperature and precipitation bands."""
    return Catalog(spark, data_dir)["staged_weather"]


def retail_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly growth, moving average and seasonal index for each series."""
    return Catalog(spark, data_dir)["retail_metrics"]


def inventory_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing demand mean, standard deviation and safety stock for each series."""
    return Catalog(spark, data_dir)["inventory_metrics"]


def macro_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling indicator means and the consumer sentiment trend, ordered by month."""
    return Catalog(spark, data_dir)["macro_trends"].orderBy("month")


def retail_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the retail mart: growth and seasonality joined with macro and climate data."""
    mart_df = Catalog(spark, data_dir)["retail_mart"]
    return marts.publish_mart(
        mart_df, f"{resolve_output_dir(spark, output_dir)}/retail_mart"
    )


def inventory_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the inventory mart: adjusted safety stock and stock recommendations."""
    mart_df = Catalog(spark, data_dir)["inventory_mart"]
    return marts.publish_mart(
        mart_df, f"{resolve_output_dir(spark, output_dir)}/inventory_mart"
    )


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag, macro, weather, calendar and interaction features for each sales row."""
    return Catalog(spark, data_dir)["forecast_features"]


def forecast_features_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features, repeating each row with weather once per indicator month in its year."""
    catalog = Catalog(spark, data_dir)
    return features.repeated_forecast_features(
        catalog["retail_sales"], catalog["staged_macro"], catalog["weather_stats"]
    )


def technical_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged forecast with its actual sales and forecast error."""
    catalog = Catalog(spark, data_dir)
    return accuracy.technical_metrics(catalog["forecast_log"], catalog["retail_sales"])


def macro_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the band of each macro indicator for each month."""
    return economy.macro_bands(Catalog(spark, data_dir)["macro_indicators"])


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar-based year-over-year growth and year-to-date sales."""
    return metrics.yearly_growth(Catalog(spark, data_dir)["retail_sales"])


def sales_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales series with missing months forward-filled from the last valid month."""
    return metrics.fill_sales_gaps(Catalog(spark, data_dir)["retail_sales"])


def state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's share of retailer sales, flagging mismatches in the reported share."""
    return shares.state_share(Catalog(spark, data_dir)["retail_sales"])


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer's market share and rank per month, state and category."""
    return shares.market_share(Catalog(spark, data_dir)["retail_sales"])


def weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily station readings into climate normals."""
    return weather.climate_normals(Catalog(spark, data_dir)["weather_readings"])
