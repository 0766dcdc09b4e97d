"""Tests for streaming jobs covering restarts, batch retries and late-arriving data."""

import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.concurrency import map_concurrently
from shelfcast.sources import scratch, stored
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.writers import parquet_writer
from shelfcast.streaming.forecasts import ForecastMape
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.sales import SalesLoad, StockAlerts
from shelfcast.streaming.weather import MonthlyWeather, StationOutages, WeatherLag
from tests.compare import assert_matches_sql
from tests.tables import (
    FETCHED_AT,
    column,
    make_forecast,
    month,
    payload,
    make_reading,
    make_sale,
    make_sales_body,
    series,
    write_table,
)

JOBS = [
    SalesLoad,
    StockAlerts,
    ForecastMape,
    MonthlyWeather,
    WeatherLag,
    StationOutages,
]
NOON = datetime(2024, 1, 1, 12)


def land_file_and_run(job: StreamJob, landing: Path, rows: list[dict]):
    """Write the rows to a new landing file, run the job to completion and return its result."""
    landing.mkdir(exist_ok=True)
    write_table(
        landing / f"{len(list(landing.iterdir()))}.parquet", job.source.name, rows
    )
    job.start(str(landing)).awaitTermination()
    return job.result()


def count_shuffled_rows(rows) -> int:
    """Execute the DataFrame and sum the shuffle-stage row counts reported by ``explain``."""
    rows.collect()
    with redirect_stdout(StringIO()) as plan:
        rows.explain("formatted")
    row_counts = re.findall(r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", plan.getvalue())
    return int(sum(map(float, row_counts)))


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.mark.parametrize("kind", JOBS)
def test_batch_retry_after_write_is_idempotent(spark, awkward_dir, output_dir, kind):
    applied_batch_ids = []

    class FailOnceJob(kind):
        def apply_batch(self, batch_df, batch_id):
            super().apply_batch(batch_df, batch_id)
            applied_batch_ids.append(batch_id)
            if len(applied_batch_ids) == 2:
                raise OSError("stopped")

    with pytest.raises(StreamingQueryException):
        FailOnceJob.over(spark, awkward_dir, output_dir).replay(awkward_dir)
    result_df = FailOnceJob.over(spark, awkward_dir, output_dir).replay(awkward_dir)
    assert applied_batch_ids == [0, 1, 1, 2]
    assert_matches_sql(result_df, kind.name, awkward_dir)


@pytest.mark.parametrize("batches", [1, 2])
def test_result_is_independent_of_batch_count(spark, awkward_dir, output_dir, batches):
    def replay_job(kind):
        return kind.over(spark, awkward_dir, output_dir).replay(awkward_dir, batches)

    for kind, result_df in zip(
        JOBS, map_concurrently(spark, replay_job, JOBS), strict=True
    ):
        assert_matches_sql(result_df, kind.name, awkward_dir)


@pytest.mark.parametrize(
    "kind, row",
    [
        (MonthlyWeather, make_reading(-1, NOON)),
        (ForecastMape, make_forecast(-1, month(0), 1.0)),
    ],
)
def test_single_row_batch_does_not_shuffle_entire_month(
    spark, tables, output_dir, landing, monkeypatch, kind, row
):
    initial_rows_by_job = {
        MonthlyWeather: [
            make_reading(n, NOON + timedelta(minutes=n), station_id=n % 50)
            for n in range(5000)
        ],
        ForecastMape: [
            make_forecast(n, month(0), 1.0, retailer_id=n) for n in range(5000)
        ],
    }
    data_dir = tables(
        retail_sales=[make_sale(month(0), 2.0, retailer_id=n) for n in range(5000)]
    )
    job = kind.over(spark, data_dir, output_dir)
    land_file_and_run(job, landing, initial_rows_by_job[kind])
    shuffled_row_counts = []

    def counting_writer(rows):
        shuffled_row_counts.append(count_shuffled_rows(rows))
        return parquet_writer(rows)

    for module in (scratch, stored):
        monkeypatch.setattr(module, "parquet_writer", counting_writer)
    land_file_and_run(job, landing, [row])
    assert 0 < sum(shuffled_row_counts) < 500


def test_compaction_limits_monthly_weather_folder_count(spark, output_dir, landing):
    job = MonthlyWeather(spark, output_dir, compact_after=2)
    for day in range(5):
        result_df = land_file_and_run(
            job, landing, [make_reading(day, NOON + timedelta(days=day))]
        )
    assert result_df.first().readings == 5
    for commits_dir in Path(job.folder).glob("*/_commits"):
        assert (
            sum(
                map(len, StoredTable(spark, str(commits_dir.parent)).folders().values())
            )
            <= 2
        )


def test_late_older_payload_inserts_without_overwriting(
    spark, empty_dir, output_dir, landing
):
    job = SalesLoad.over(spark, empty_dir, output_dir)
    land_file_and_run(
        job, landing, [payload(1, make_sales_body({"2024-01": {"CA": 2.0}}))]
    )
    older_body = make_sales_body({"2024-01": {"CA": 1.0, "TX": 5.0}})
    # The second payload body is intentionally malformed.
    late_payloads = [
        payload(2, older_body, FETCHED_AT - timedelta(days=1)),
        payload(3, "{"),
    ]
    assert column(
        land_file_and_run(job, landing, late_payloads), "category_445_sales", "state"
    ) == [2.0, 5.0]
    assert column(job.quarantine.read(), "body", "payload_id") == ["{"]


def test_late_arriving_month_retracts_stock_alert(spark, output_dir, landing):
    job = StockAlerts(spark, output_dir)
    assert column(
        land_file_and_run(job, landing, series([None, 10.0, 11.0, 50.0])), "month"
    ) == [month(3)]
    assert land_file_and_run(job, landing, series([90.0])).isEmpty()


def test_corrections_lower_max_temp_and_remove_state_row(spark, output_dir, landing):
    job = MonthlyWeather(spark, output_dir)
    initial_readings = [
        make_reading(1, NOON, temperature=40.0),
        make_reading(2, NOON, station_id=2, state="TX"),
    ]
    assert column(
        land_file_and_run(job, landing, initial_readings), "max_temp", "state"
    ) == [40.0, None]
    corrections = [
        make_reading(3, NOON, temperature=4.0),
        make_reading(4, NOON, station_id=2, state=None),
    ]
    assert column(
        land_file_and_run(job, landing, corrections), "max_temp", "state"
    ) == [4.0]


def test_late_readings_split_and_retract_outage(spark, output_dir, landing):
    job = StationOutages(spark, output_dir)

    def ingest_and_get_gap_hours(*days: int) -> list[float]:
        rows = [make_reading(day, NOON + timedelta(days=day)) for day in days]
        return column(land_file_and_run(job, landing, rows), "gap_hours", "last_seen")

    assert ingest_and_get_gap_hours(0, 5) == [120.0]
    assert ingest_and_get_gap_hours(2) == [48.0, 72.0]
    assert ingest_and_get_gap_hours(1, 3, 4) == []


def test_deduplicates_readings_regardless_of_lateness(spark, output_dir, landing):
    job = WeatherLag(spark, output_dir)
    land_file_and_run(
        job,
        landing,
        [make_reading(1, NOON), make_reading(2, NOON + timedelta(days=900))],
    )
    assert column(
        land_file_and_run(job, landing, [make_reading(1, NOON)]),
        "readings",
        "hour_start",
    ) == [1, 1]


def test_batch_failure_after_state_update_does_not_lose_data(
    spark, awkward_dir, output_dir
):
    class FailBeforeWriteJob(WeatherLag):
        def apply_batch(self, batch_df, batch_id):
            if batch_id == 1:
                batch_df.count()
                raise OSError("stopped")
            super().apply_batch(batch_df, batch_id)

    with pytest.raises(StreamingQueryException):
        FailBeforeWriteJob(spark, output_dir).replay(awkward_dir)
    result_df = WeatherLag(spark, output_dir).replay(awkward_dir)
    assert_matches_sql(result_df, WeatherLag.name, awkward_dir)


def test_compaction_across_many_batches_preserves_result(
    spark, awkward_dir, output_dir
):
    result_df = WeatherLag(spark, output_dir).replay(awkward_dir, batches=26)
    assert_matches_sql(result_df, WeatherLag.name, awkward_dir)


def test_multi_file_table_is_streamed_in_place(spark, tmp_path, output_dir):
    table_dir = tmp_path / "weather_readings.parquet"
    table_dir.mkdir()
    for i in range(5):
        write_table(
            table_dir / f"{i}.parquet", "weather_readings", [make_reading(i, NOON)]
        )
    assert WeatherLag(spark, output_dir).replay(str(tmp_path)).first().readings == 5
    assert not list(Path(output_dir).glob("*/landing*"))


def test_starting_stream_preserves_session_config(spark, output_dir, landing):
    original_conf = spark.conf.getAll
    land_file_and_run(WeatherLag(spark, output_dir), landing, [make_reading(1, NOON)])
    assert spark.conf.getAll == original_conf
