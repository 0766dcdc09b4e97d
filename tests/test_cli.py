"""Test the command-line interface."""

import json
import os

import pytest

from shelfcast.cli import main
from shelfcast.dashboards.serving import DASHBOARD_STATEMENTS
from shelfcast.models.catalog import Catalog
from shelfcast.registry import QUERIES
from shelfcast.sources.stored import StoredTable
from shelfcast.streaming.sales import StockAlerts
from tests.compare import assert_matches_sql
from tests.tables import (
    make_climate_stats,
    column,
    make_indicators,
    month,
    payload,
    make_sales_body,
    series,
    write_table,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(text.endswith(".") for text in descriptions.values())


def test_query_persists_tables_and_saves_result(
    spark, awkward_dir, tmp_path, output_dir
):
    result_path = str(tmp_path / "result")
    options = [
        "--data-dir",
        awkward_dir,
        "--output-dir",
        output_dir,
        "--save-to",
        result_path,
    ]
    assert main(["query", "retail_mart", *options]) == 0
    assert_matches_sql(spark.read.parquet(result_path), "retail_mart", awkward_dir)
    assert StoredTable(spark, f"{output_dir}/retail_mart").exists()


def test_sql_resolves_models_by_name(tables, capsys):
    statement = "SELECT max(mom_growth_445) FROM retail_mart"
    assert (
        main(["sql", statement, "--data-dir", tables(retail_sales=series([8.0, 9.0]))])
        == 0
    )
    assert "0.125" in capsys.readouterr().out


@pytest.mark.parametrize("month_number, exit_code", [(12, 0), (13, 1)])
def test_refresh_fails_on_data_test_failure(
    tables, output_dir, month_number, exit_code
):
    data_dir = tables(
        retail_sales=series([1.0]),
        weather_stats=[make_climate_stats("CA", month_number)],
    )
    options = [
        "--data-dir",
        data_dir,
        "--output-dir",
        output_dir,
        "--run-time",
        "2025-05-06",
    ]
    assert main(["refresh", *options]) == exit_code


def test_release_fails_on_blocking_data_test_failure(tables, output_dir, capsys):
    options = [
        "--data-dir",
        tables(retail_sales=series([1.0])),
        "--output-dir",
        output_dir,
    ]
    assert (
        main(
            ["release", *options, "--run-time", "2025-05-06", "--block", "relationship"]
        )
        == 1
    )
    assert "retail_sales.macro_indicators" in capsys.readouterr().out


@pytest.mark.parametrize(
    "commands", [["refresh", "backfill", "load"], ["load", "backfill"]]
)
def test_commands_preserve_existing_rows_and_rejected_records(
    spark, tables, tmp_path, commands
):
    # The bodies "{" and "[" are intentionally malformed JSON.
    data_dir = tables(
        retail_sales=series([1.0, 2.0], 2019),
        macro_indicators=[make_indicators(month(0))],
        sales_payloads=[payload(1, make_sales_body({"2019-02": {"CA": 5.0}}))],
        macro_payloads=[payload(1, "{")],
    )
    (tmp_path / "sound.json").write_text('{"2023-02": {}}')
    (tmp_path / "broken.json").write_text("[")
    arguments = {
        "refresh": ["--data-dir", data_dir, "--run-time", "2025-05-06"],
        "backfill": ["--data-dir", data_dir, "--years", "2019", "2020"],
        "load": ["macro", str(tmp_path)],
    }
    for command in commands:
        assert main([command, *arguments[command], "--output-dir", data_dir]) == 0
    assert column(Catalog(spark, data_dir)["retail_sales"], "category_445_sales") == [
        1.0,
        5.0,
    ]
    assert column(Catalog(spark, data_dir)["staged_macro"], "month") == [
        month(0),
        month(1),
    ]
    rejected_df = StoredTable(spark, f"{data_dir}/rejected_macro_payloads").read()
    assert column(rejected_df, "body", "body") == (
        ["[", "{"] if "refresh" in commands else ["["]
    )


@pytest.mark.parametrize("name", DASHBOARD_STATEMENTS)
def test_sql_executes_dashboard_statements(spark, awkward_dir, output_dir, name):
    options = ["--data-dir", awkward_dir, "--save-to", output_dir]
    assert main(["sql", DASHBOARD_STATEMENTS[name], *options]) == 0
    constant_cols = ["retailer_id"] if name == "forecast_mape" else []
    assert_matches_sql(
        spark.read.parquet(output_dir).drop(*constant_cols), name, awkward_dir
    )


def test_backfill_loads_the_given_years(spark, awkward_dir, output_dir):
    options = ["--data-dir", awkward_dir, "--output-dir", output_dir, "--years", "2024"]
    assert main(["backfill", *options]) == 0
    assert list(StoredTable(spark, f"{output_dir}/retail_sales").folders()) == ["2024"]


def test_load_applies_json_files_in_fetch_order(spark, tmp_path, output_dir):
    partition_dir = tmp_path / "fetched" / "retailer_id=7"
    partition_dir.mkdir(parents=True)
    for name, food, fetched_at in [
        ("a", 2.0, 1_740_000_060),
        ("b", 1.0, 1_740_000_000),
    ]:
        path = partition_dir / f"{name}.json"
        path.write_text(
            json.dumps(make_sales_body({"2024-01": {"CA": food}}), indent=2)
        )
        os.utime(path, (fetched_at, fetched_at))
    # This JSON document is intentionally truncated.
    (partition_dir / "c.json").write_text('{"metadata": ')

    assert (
        main(["load", "sales", str(partition_dir.parent), "--output-dir", output_dir])
        == 0
    )
    (row,) = StoredTable(spark, f"{output_dir}/retail_sales").read().collect()
    assert (row.retailer_id, row.category_445_sales) == (7, 2.0)
    assert (
        StoredTable(spark, f"{output_dir}/rejected_sales_payloads").read().count() == 1
    )


def test_stream_processes_files_in_landing_dir(spark, empty_dir, tmp_path, output_dir):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    write_table(
        landing_dir / "first.parquet", "retail_sales", series([10.0, 11.0, 50.0])
    )
    options = ["--data-dir", empty_dir, "--output-dir", output_dir]
    assert main(["stream", "stream_stock_alerts", str(landing_dir), *options]) == 0
    assert column(StockAlerts(spark, output_dir).result(), "recommendation") == [
        "Increase"
    ]
