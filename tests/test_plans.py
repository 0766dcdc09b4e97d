"""Test the jobs end to end: quality gates, retries, crash recovery and incremental runs."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfcast.dashboards.serving import DASHBOARD_STATEMENTS, execute_sql
from shelfcast.domain import POST_LOAD_TIME
from shelfcast.ingest.queries import sales_load
from shelfcast.models.catalog import MODELS, Catalog
from shelfcast.plans import queries
from shelfcast.plans.backfill import backfill_sales
from shelfcast.plans.incremental import update_inventory_mart
from shelfcast.plans.refresh import refresh
from shelfcast.plans.release import run_gated_release
from shelfcast.plans.steps import StepLog
from shelfcast.sources.stored import StoredTable
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import make_climate_stats, column, payload, make_sales_body, series


class SimulatedCrash(BaseException):
    """Simulates a killed job. Extends BaseException so that retries do not catch it."""


def inject_crash(monkeypatch, crash_step: str, marked: bool) -> None:
    """Crash the job after a step's action runs, marking the step finished only if `marked`."""
    original_run = StepLog.run

    def run_then_crash(step_log, step, action):
        if step != crash_step:
            return original_run(step_log, step, action)
        if marked:
            original_run(step_log, step, action)
        else:
            action()
        raise SimulatedCrash

    monkeypatch.setattr(StepLog, "run", run_then_crash)


def get_table_versions(spark, output_dir: str) -> dict[str, int]:
    table_paths = (path.parent for path in Path(output_dir).glob("*/_commits"))
    return {path.name: StoredTable(spark, str(path)).version() for path in table_paths}


def test_step_is_retried_three_times_and_skipped_once_finished(spark, output_dir):
    action = Mock(side_effect=[OSError, OSError, OSError, None])
    for _ in range(2):
        StepLog(spark, output_dir, "run").run("step", action)
    assert action.call_count == 4


def test_step_stays_unfinished_after_exhausting_retries(spark, output_dir):
    action = Mock(side_effect=OSError)
    step_log = StepLog(spark, output_dir, "run")
    with pytest.raises(OSError):
        step_log.run("step", action)
    assert action.call_count == 4
    assert step_log.finished() == []


def test_failed_data_tests_keep_models_but_skip_history(spark, awkward_dir, output_dir):
    queries.model_run(spark, awkward_dir, output_dir)
    expected = {"retail_mart", "inventory_mart", "test_results"}
    assert set(get_table_versions(spark, f"{output_dir}/declared")) == expected
    assert set(get_table_versions(spark, f"{output_dir}/corrected")) == expected | {
        "retail_mart_history"
    }
    assert all(spark.table(name).count() > 0 for name in MODELS)


def test_failed_data_test_blocks_refresh_snapshot(spark, tables, output_dir):
    data_dir = tables(
        retail_sales=series([1.0, 2.0]), weather_stats=[make_climate_stats("CA", 13)]
    )
    result_df = queries.monthly_refresh(spark, data_dir, output_dir)
    assert (
        column(result_df, "snapshot_at")
        == column(result_df, "mom_growth_445")
        == [None, None]
    )
    assert "retail_mart_history" not in get_table_versions(spark, output_dir)


def test_resumed_refresh_skips_finished_steps(
    spark, awkward_dir, tmp_path, monkeypatch
):
    resumed_dir = str(tmp_path / "stopped")
    baseline_dir = str(tmp_path / "unbroken")
    for step in ("macro", "retail_mart", "tests", "snapshot"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash(patch, step, marked=True)
            queries.monthly_refresh(spark, awkward_dir, resumed_dir)
    result_df = queries.monthly_refresh(spark, awkward_dir, resumed_dir)
    assert_matches_sql(result_df, "monthly_refresh", awkward_dir)
    queries.monthly_refresh(spark, awkward_dir, baseline_dir)
    assert get_table_versions(spark, resumed_dir) == get_table_versions(
        spark, baseline_dir
    )


def test_rerunning_unmarked_step_is_idempotent(
    spark, awkward_dir, output_dir, monkeypatch
):
    for step in ("sales", "snapshot"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash(patch, step, marked=False)
            queries.monthly_refresh(spark, awkward_dir, output_dir)
    result_df = queries.monthly_refresh(spark, awkward_dir, output_dir)
    assert_matches_sql(result_df, "monthly_refresh", awkward_dir)


def test_next_monthly_refresh_updates_existing_tables(spark, tables, output_dir):
    refresh(spark, tables(retail_sales=series([10.0])), output_dir, POST_LOAD_TIME)
    june = datetime(2025, 6, 6)
    incoming_dir = tables(
        sales_payloads=[payload(1, make_sales_body({"2023-02": {"CA": 15.0}}))]
    )
    result_df = queries.monthly_refresh(spark, incoming_dir, output_dir, june)
    assert column(result_df, "mom_growth_445") == [None, 0.5]
    history_df = StoredTable(spark, f"{output_dir}/retail_mart_history").read()
    assert column(history_df, "valid_to", "month", "valid_from") == [june, None, None]
    assert not any("closed" in path for path in result_df.inputFiles())


def test_queries_read_tables_refreshed_in_place(spark, tables):
    revision = payload(1, make_sales_body({"2023-02": {"CA": 15.0}}))
    warehouse_dir = tables(retail_sales=series([10.0, 11.0]), sales_payloads=[revision])
    refresh(spark, warehouse_dir, warehouse_dir, POST_LOAD_TIME)
    assert column(
        Catalog(spark, warehouse_dir)["retail_metrics"], "mom_growth_445"
    ) == [None, 0.5]


def test_materialized_marts_are_used_until_invalidated_by_load(spark, tables):
    warehouse_dir = tables(retail_sales=series([10.0]))
    refresh(spark, warehouse_dir, warehouse_dir, POST_LOAD_TIME)
    for name in ("retail_mart", "inventory_mart", "inventory_metrics"):
        assert all(
            "_mart/" in path
            for path in Catalog(spark, warehouse_dir)[name].inputFiles()
        )
    incoming_dir = tables(
        sales_payloads=[payload(1, make_sales_body({"2023-02": {"CA": 15.0}}))]
    )
    sales_load(spark, incoming_dir, warehouse_dir)
    assert column(Catalog(spark, warehouse_dir)["retail_mart"], "mom_growth_445") == [
        None,
        0.5,
    ]


def test_serving_reads_stored_tables_without_modifying_them(
    spark, awkward_dir, output_dir, capsys
):
    queries.dashboard_serving(spark, awkward_dir, output_dir)
    versions_before = get_table_versions(spark, output_dir)
    rerun_df = queries.dashboard_serving(spark, awkward_dir, output_dir)
    assert_matches_sql(rerun_df, "dashboard_serving", awkward_dir)
    assert get_table_versions(spark, output_dir) == versions_before

    one_year_sql = (
        f"{DASHBOARD_STATEMENTS['inventory_extract']} WHERE year(month) = 2023"
    )
    one_year_df = execute_sql(spark, output_dir, one_year_sql)
    assert {Path(path).parent.name for path in one_year_df.inputFiles()} == {
        "part=2023"
    }
    winter_sql = (
        "SELECT * FROM retail_mart WHERE month BETWEEN '2022-12-01' AND '2023-02-01'"
    )
    partitions = {
        Path(path).parent.name
        for path in execute_sql(spark, output_dir, winter_sql).inputFiles()
    }
    assert partitions == {"part=2022", "part=2023"}
    one_year_df.explain()
    assert "Window" not in capsys.readouterr().out
    assert (
        execute_sql(spark, output_dir, "SELECT * FROM retail_mart_history").count() > 0
    )


@pytest.mark.parametrize(
    "blocking, status, rows", [((), "warn", 1), (["range"], "fail", 0)]
)
def test_range_check_blocks_release_only_when_configured(
    spark, tables, output_dir, blocking, status, rows
):
    data_dir = tables(retail_sales=series([1.0, -1.0]))
    results_df = run_gated_release(
        spark, data_dir, output_dir, POST_LOAD_TIME, blocking
    )
    (actual,) = results_df.where("test = 'retail_sales.category_445_sales'").collect()
    assert (actual.failures, actual.status, actual.snapshot_rows) == (1, status, rows)
    versions = get_table_versions(spark, output_dir)
    assert {"retail_sales", "retail_mart", "release_tests"} <= set(versions)
    assert ("retail_mart_history" in versions) == bool(rows)


@pytest.mark.parametrize("years", [None, [2025, 2018, 2023, 2024, 2020]])
def test_resumed_backfill_loads_only_unfinished_years(
    spark, awkward_dir, output_dir, monkeypatch, years
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, "2023", marked=True)
        queries.sales_backfill(spark, awkward_dir, output_dir, years)
    table = StoredTable(spark, f"{output_dir}/retail_sales")
    partitions_before = table.folders()
    assert list(partitions_before) == ["2023"]

    loaded_df = queries.sales_backfill(spark, awkward_dir, output_dir, years)
    assert_matches_sql(loaded_df, "sales_backfill", awkward_dir)
    assert table.folders()["2023"] == partitions_before["2023"]


def test_backfill_is_idempotent(spark, awkward_dir, output_dir):
    payloads_df = Catalog(spark, awkward_dir)["sales_payloads"]
    first_run_df = backfill_sales(payloads_df, output_dir)
    assert_same_rows(
        backfill_sales(payloads_df, output_dir, [2024], run="again"), first_run_df
    )


def test_incremental_mart_updates_match_full_rebuild(spark, tables, output_dir):
    data_dir = tables(
        retail_sales=series([10.0, 20.0, 30.0]) + series([1.0], state="TX"),
        sales_payloads=[
            payload(1, make_sales_body({"2023-01": {"CA": 40.0, "NY": 5.0}})),
            payload(2, make_sales_body({"2023-04": {"CA": 50.0}})),
        ],
    )
    catalog = Catalog(spark, data_dir)
    for payload_id in (1, 2, 2):
        batch_df = catalog["sales_payloads"].where(f"payload_id = {payload_id}")
        mart_df = update_inventory_mart(catalog, batch_df, output_dir)
    expected = run_sql("inventory_mart_incremental", data_dir)
    assert_same_rows(mart_df.drop("refreshed"), expected.drop_columns("refreshed"))
    assert column(mart_df.where("refreshed"), "state") == ["CA"] * 4
    assert column(mart_df.where("refreshed"), "month")[-1] == date(2023, 4, 1)
