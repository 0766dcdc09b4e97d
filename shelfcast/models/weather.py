"""Weather models built from daily station readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns
from shelfcast.functions.dates import month_code, month_start
from shelfcast.operators.merge import get_latest_records
from shelfcast.sources.schemas import (
    CLIMATE_MEASURES,
    READING_MEASURES,
    WEATHER_READINGS,
)

# Sentinel value that stations send for a missing measurement.
MISSING_VALUE = -9999.0
# Deduplication order: a correction sorts after the reading it replaces.
CORRECTION_ORDER = ("received_at", "reading_id")
# Daily measures that are summed over a month; all other measures are averaged.
CUMULATIVE_MEASURES = ("precipitation", "sunshine_hours")
OBSERVED_MEASURES = ("temperature", "precipitation")


def get_latest_readings(readings_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return station, state, calendar month and measures for the latest version of each reading.

    A correction with a null state retracts the reading, so states are filtered after deduplication.
    """
    latest_df = get_latest_records(
        readings_df, WEATHER_READINGS.key, CORRECTION_ORDER, ["state", *measures]
    )
    return latest_df.where(F.col("state").isNotNull()).select(
        "station_id",
        "state",
        month_start("observed_at").alias("month"),
        *(F.nullif(name, F.lit(MISSING_VALUE)).alias(name) for name in measures),
    )


def climate_normals(readings_df: DataFrame) -> DataFrame:
    """Aggregate readings across all years to one climate row per state and month of the year.

    Cumulative measures are averaged over monthly station totals, and the rest over all readings.
    """
    station_months_df = (
        get_latest_readings(readings_df, READING_MEASURES)
        .groupBy("state", "month", "station_id")
        .agg(*_sums_and_counts(READING_MEASURES))
    )
    climate_exprs = dict(
        zip(CLIMATE_MEASURES, map(_climate_normal, READING_MEASURES), strict=True)
    )
    return station_months_df.groupBy("state", month_code("month").alias("month")).agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        *alias_columns(climate_exprs),
    )


def aggregate_station_months(readings_df: DataFrame) -> DataFrame:
    """Compute partial weather aggregates per station, state and calendar month."""
    return (
        get_latest_readings(readings_df, OBSERVED_MEASURES)
        .groupBy("station_id", "month", "state")
        .agg(
            *_sums_and_counts(OBSERVED_MEASURES),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
        )
    )


def aggregate_monthly_weather(station_months_df: DataFrame) -> DataFrame:
    """Roll up ``aggregate_station_months`` to temperature and precipitation per state and month."""
    return station_months_df.groupBy("state", "month").agg(
        F.sum("readings").alias("readings"),
        _mean("temperature").alias("mean_temp"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        _mean("precipitation").alias("mean_daily_precipitation"),
    )


def _sums_and_counts(measures: Sequence[str]) -> list[Column]:
    return [
        F.count("*").alias("readings"),
        *(F.sum(name).alias(f"sum_{name}") for name in measures),
        *(F.count(name).alias(f"count_{name}") for name in measures),
    ]


def _climate_normal(measure: str) -> Column:
    return F.avg(f"sum_{measure}") if measure in CUMULATIVE_MEASURES else _mean(measure)


def _mean(measure: str) -> Column:
    return F.try_divide(F.sum(f"sum_{measure}"), F.sum(f"count_{measure}"))
