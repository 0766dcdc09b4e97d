"""Test that every query expressible in SQL matches its plain SQL reference."""

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from shelfcast.plain_sql import has_plain_sql
from shelfcast.registry import QUERIES
from tests.compare import assert_matches_sql, assert_same_rows

QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]
HISTORY_QUERIES = ["sales_history", "macro_history", "weather_history"]
TIMESTAMP_QUERIES = [
    "stream_weather_lag",
    "stream_station_outages",
    "macro_known_at_forecast",
]

# These queries summarize the input tables, so they return rows even when the tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "model_run": 22,
    "quality_gate": 146,
    "declared_tests": 35,
    "corrected_tests": 33,
    "source_freshness": 12,
    "unique_key_checks": 6,
    "relationship_checks": 4,
    "range_checks": 24,
    "mape_by_category": 2,
    "correlation_matrix": 25,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Return a future per selected (folder, query). The jobs are tiny, so they run concurrently."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["folder"], item.callspec.params["name"])
        for item in selected
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (folder, name): pool.submit(
                run_query, name, request.getfixturevalue(folder)
            )
            for folder, name in cases
        }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_plain_sql(request, results, folder, name):
    assert_matches_sql(
        results[folder, name].result(), name, request.getfixturevalue(folder)
    )


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_row_count_on_empty_input(results, folder, name):
    assert len(results[folder, name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", [*HISTORY_QUERIES, "market_share", "season_box"])
def test_matches_plain_sql_when_groups_exceed_task_size(
    spark, awkward_dir, tiny_tasks, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", TIMESTAMP_QUERIES)
def test_matches_plain_sql_in_dst_time_zone(spark, awkward_dir, setting, name):
    with setting("spark.sql.session.timeZone", "America/Los_Angeles"):
        assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "values", [[1.0, 2.000001], [1.0, None], [1.0, 2.0, 2.0], [1.0]]
)
def test_assert_same_rows_detects_differences(values):
    with pytest.raises(AssertionError):
        assert_same_rows(pd.DataFrame({"x": values}), pd.DataFrame({"x": [2.0, 1.0]}))
