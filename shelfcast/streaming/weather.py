"""Streaming jobs for weather station readings."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import flag, record
from shelfcast.functions.dates import hour_start, hours_between, month_start
from shelfcast.models.weather import (
    CORRECTION_ORDER,
    OBSERVED_MEASURES,
    aggregate_monthly_weather,
    aggregate_station_months,
)
from shelfcast.operators.merge import get_latest_records
from shelfcast.quality.freshness import TARGET_HOURS, WEATHER_FRESHNESS
from shelfcast.sources.keyed import COMPACT_AFTER, KeyedTable
from shelfcast.sources.schemas import WEATHER_READINGS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored import StoredTable
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.totals import IncrementalAggregationJob, add


class WeatherLag(IncrementalAggregationJob):
    """Track ingestion lag against the target, warning and error thresholds, by hour received."""

    name = "stream_weather_lag"
    source = WEATHER_READINGS
    key = ("hour_start",)
    merges = {
        **dict.fromkeys(
            ["readings", "within_target", "over_warning", "over_error"], add
        ),
        "max_lag_hours": F.greatest,
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return super().transform(
            stream_df.select("reading_id", "observed_at", "received_at")
        )

    def totals_of(self, batch_df: DataFrame) -> DataFrame:
        lag = hours_between("observed_at", "received_at")
        return batch_df.groupBy(hour_start("received_at").alias("hour_start")).agg(
            F.count("*").alias("readings"),
            F.count_if(lag < TARGET_HOURS).alias("within_target"),
            F.count_if(lag > WEATHER_FRESHNESS.warn_hours).alias("over_warning"),
            F.count_if(lag > WEATHER_FRESHNESS.error_hours).alias("over_error"),
            F.max(lag).alias("max_lag_hours"),
        )


class MonthlyWeather(StreamJob):
    """Maintain each state's observed monthly weather.

    A correction can retract a monthly min or max, which a running aggregate cannot undo, so the job
    stores the readings as well as their aggregates per station and month. Each micro-batch
    recomputes only the affected station-months, then rolls those months up by state again.
    """

    name = "stream_weather_monthly"
    source = WEATHER_READINGS

    _STATION_MONTH = ("station_id", "month")
    _READING = (*_STATION_MONTH, "observed_at")

    def __init__(
        self, spark: SparkSession, output_dir: str, compact_after: int = COMPACT_AFTER
    ) -> None:
        super().__init__(spark, output_dir)
        make_table = partial(KeyedTable, spark, compact_after=compact_after)
        self._readings = make_table(
            f"{self.folder}/current", self._READING, CORRECTION_ORDER
        )
        self._stations = make_table(f"{self.folder}/stations", self._STATION_MONTH)
        self.table = StoredTable(spark, f"{self.folder}/result")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        required_columns = [
            *WEATHER_READINGS.key,
            *CORRECTION_ORDER,
            "state",
            *OBSERVED_MEASURES,
        ]
        return stream_df.select(
            *required_columns, month_start("observed_at").alias("month")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        latest = materialize(
            get_latest_records(batch_df, self._READING, CORRECTION_ORDER), "readings"
        )
        self._readings.upsert(latest)
        months = [month for (month,) in latest.select("month").distinct().collect()]
        month_filter = F.col("month").isin(months)

        affected = latest.select(*self._STATION_MONTH).distinct()
        stats = aggregate_station_months(
            self._readings.read(matching=affected).where(month_filter)
        )
        # Replace each station-month in full, clearing it if all of its states were retracted.
        states = F.collect_list(F.struct(*stats.drop(*self._STATION_MONTH).columns))
        nested_stats = stats.groupBy(*self._STATION_MONTH).agg(states.alias("states"))
        self._stations.upsert(
            affected.join(nested_stats, list(self._STATION_MONTH), "left")
        )

        stations = self._stations.read().where(month_filter)
        weather = aggregate_monthly_weather(
            stations.select("month", F.inline("states"))
        )
        if self.table.exists():
            weather = weather.unionByName(self.table.read().where(~month_filter))
        self.table.overwrite(weather)

    def result(self) -> DataFrame:
        return self.table.read()


class StationOutages(StreamJob):
    """Track gaps in each station's readings that exceed the freshness error threshold.

    The job stores each station's uptime intervals and derives outages from the gaps between them.
    A reading can only start, extend or merge intervals, so a micro-batch needs no earlier readings.
    A station has at most one interval per day, regardless of how many readings it sends.
    """

    name = "stream_station_outages"
    source = WEATHER_READINGS

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = KeyedTable(spark, f"{self.folder}/result", ["station_id"])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # An outage cannot fit within one day, so only each day's first and last readings matter.
        uptime = (
            batch_df.groupBy("station_id", F.col("observed_at").cast("date"))
            .agg(
                F.min("observed_at").alias("first_seen"),
                F.max("observed_at").alias("last_seen"),
            )
            .select("station_id", "first_seen", "last_seen")
        )
        if self.table.version():
            existing = self.table.read().join(uptime, "station_id", "left_semi")
            uptime = uptime.unionByName(
                existing.select("station_id", F.inline("spells"))
            )
        self.table.upsert(
            _merge_uptime_intervals(uptime).withColumn(
                "outages", _gaps_between(F.col("spells"))
            )
        )

    def result(self) -> DataFrame:
        return self.table.read().select("station_id", F.inline("outages"))


def _merge_uptime_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals not separated by an outage and return a sorted array for each station."""
    window = Window.partitionBy("station_id").orderBy("first_seen", "last_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_outage = (
        hours_between(previous_end, "first_seen") > WEATHER_FRESHNESS.error_hours
    )
    return (
        intervals.withColumn("follows_outage", flag(follows_outage))
        .withColumn("spell", F.sum("follows_outage").over(window))
        .groupBy("station_id", "spell")
        .agg(
            record(first_seen=F.min("first_seen"), last_seen=F.max("last_seen")).alias(
                "period"
            )
        )
        .groupBy("station_id")
        .agg(F.sort_array(F.collect_list("period")).alias("spells"))
    )


def _gaps_between(intervals: Column) -> Column:
    def build_gap(next_interval: Column, index: Column) -> Column:
        start = intervals[index]["last_seen"]
        end = next_interval["first_seen"]
        return record(
            last_seen=start, next_seen=end, gap_hours=hours_between(start, end)
        )

    return F.transform(F.slice(intervals, 2, F.size(intervals) - 1), build_gap)
