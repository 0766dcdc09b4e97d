"""Check the physical query plans for scalability regressions."""

import inspect
import re

import pytest

from shelfcast.ingest.load import FEEDS, preview_load
from shelfcast.ingest.payloads import APPLY_ORDER
from shelfcast.ingest.sales import SALES_FEED
from shelfcast.models.catalog import Catalog
from shelfcast.operators.merge import compact_changes
from shelfcast.registry import QUERIES

# The JVM does not JIT-compile methods above this size, so they run about ten times slower.
JVM_HUGE_METHOD_BYTES = 8000

QUERIES_WITHOUT_STORAGE = [
    name
    for name, query in QUERIES.items()
    if "output_dir" not in inspect.signature(query).parameters
]
SINGLE_SERIES_SHUFFLE_QUERIES = [
    "retail_metrics",
    "inventory_metrics",
    "inventory_extract",
    "yearly_growth",
    "sales_gap_fill",
    "sales_outliers",
    "recommendation_streaks",
    "recommendation_changes",
    "seasonal_profiles",
    "smoothing_forecast",
    "seasonal_smoothing_forecast",
    "series_trend_models",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(
        r"Arguments: hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_STORAGE)
def test_plan_has_no_cross_joins_or_python_execution(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|ExistingRDD", plan)


@pytest.mark.parametrize("name", SINGLE_SERIES_SHUFFLE_QUERIES)
def test_series_queries_shuffle_once(spark, sample_dir, plan_of, name):
    (keys,) = extract_shuffle_keys(plan_of(QUERIES[name](spark, sample_dir)))
    assert keys.startswith("retailer_id, state")


@pytest.mark.parametrize("name", ["retail_mart", "inventory_mart", "forecast_features"])
def test_lookup_joins_do_not_reshuffle_sales(spark, sample_dir, plan_of, name):
    plan = plan_of(Catalog(spark, sample_dir)[name])
    assert [keys for keys in extract_shuffle_keys(plan) if "state" in keys] == [
        "retailer_id, state"
    ]
    assert "SortMergeJoin" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["economic_impact"](spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(category_445_sales,0.0\)", plan
    )
    assert "national_445_total" not in plan


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_payload_body_is_parsed_once(spark, sample_dir, plan_of, feed):
    catalog = Catalog(spark, sample_dir)
    records_df = feed.accepted_records(catalog[feed.payloads.name])
    plan = plan_of(
        compact_changes(records_df, feed.target.key, APPLY_ORDER, feed.insert_only)
    )
    assert plan.count("from_json(") == 1


def test_small_upsert_does_not_shuffle_stored_sales(spark, sample_dir, plan_of):
    assert (
        extract_shuffle_keys(
            plan_of(preview_load(SALES_FEED, Catalog(spark, sample_dir)))
        )
        == []
    )


def test_payloads_with_many_partitions_are_not_repartitioned(spark, plan_of):
    payloads_df = spark.range(0, 100, 1, 50).selectExpr(
        "id AS payload_id", "'{}' AS body"
    )
    assert "Exchange" not in plan_of(SALES_FEED.inspect(payloads_df))


@pytest.mark.parametrize("name", ["inventory_mart", "forecast_features"])
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, setting, capsys, name
):
    with setting("spark.sql.adaptive.enabled", "false"):
        Catalog(spark, sample_dir)[name].explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JVM_HUGE_METHOD_BYTES
