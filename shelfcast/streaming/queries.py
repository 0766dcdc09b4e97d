"""Entry points that replay a complete input table through each streaming job."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.scratch import resolve_output_dir
from shelfcast.streaming.forecasts import ForecastMape
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.sales import SalesLoad, StockAlerts
from shelfcast.streaming.weather import MonthlyWeather, StationOutages, WeatherLag


def stream_sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the sales payloads into a table seeded with the existing sales."""
    return _replay(SalesLoad, spark, data_dir, output_dir)


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the sales and return the final set of stock alerts."""
    return _replay(StockAlerts, spark, data_dir, output_dir)


def stream_forecast_mape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the forecast log and return each retailer's monthly forecast MAPE."""
    return _replay(ForecastMape, spark, data_dir, output_dir)


def stream_weather_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the weather readings and return each state's observed monthly weather."""
    return _replay(MonthlyWeather, spark, data_dir, output_dir)


def stream_weather_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the weather readings and return hourly ingestion lag metrics."""
    return _replay(WeatherLag, spark, data_dir, output_dir)


def stream_station_outages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the weather readings and return the final set of station outages."""
    return _replay(StationOutages, spark, data_dir, output_dir)


def _replay(
    job: type[StreamJob], spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return job.over(spark, data_dir, resolve_output_dir(spark, output_dir)).replay(
        data_dir
    )
