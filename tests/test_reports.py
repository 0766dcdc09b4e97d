"""Test shares, rollups, revisions and histories on synthetic rows against hand-computed values."""

from datetime import datetime, timedelta

from shelfcast.domain import POST_LOAD_TIME, PRE_LOAD_TIME
from shelfcast.registry import QUERIES
from tests.compare import assert_rows
from tests.tables import (
    FETCHED_AT,
    make_indicators,
    month,
    payload,
    make_reading,
    make_sale,
    make_sales_body,
    series,
    make_weather_body,
)

JAN, FEB = month(0), month(1)
FOOD_FILTER = "category = '445'"


def test_state_share_computes_shares_and_flags_mismatches(spark, tables):
    sales = [
        make_sale(JAN, 30.0),
        make_sale(JAN, 10.0, state="TX", category_445_share=0.502),
        make_sale(FEB, 0.0),
    ]
    assert_rows(
        QUERIES["state_share"](spark, tables(retail_sales=sales)).where(FOOD_FILTER),
        "month state states_total computed_share mismatch",
        [
            (JAN, "CA", 40, 0.75, False),
            (JAN, "TX", 40, 0.25, True),
            (FEB, "CA", 0, None, None),
        ],
    )


def test_tied_sales_have_same_market_rank(spark, tables):
    sales = [
        make_sale(JAN, value, retailer_id=n)
        for n, value in enumerate([40.0, 40.0, 20.0, 0.0])
    ]
    assert_rows(
        QUERIES["market_share"](spark, tables(retail_sales=sales)).where(FOOD_FILTER),
        "retailer_id retailers market_share market_rank",
        [(0, 3, 0.4, 1), (1, 3, 0.4, 1), (2, 3, 0.2, 3)],
    )


def test_indicator_bands_at_boundary_values(spark, tables):
    values = {
        "consumer_confidence": 100.0,
        "unemployment_rate": 10.0,
        "inflation_rate": -0.1,
    }
    row = make_indicators(JAN, gdp_growth_rate=2.1, federal_funds_rate=0.0, **values)
    assert_rows(
        QUERIES["macro_bands"](spark, tables(macro_indicators=[row])),
        "indicator band",
        [
            ("consumer_confidence", None),
            ("federal_funds_rate", "Low"),
            ("gdp_growth_rate", "Strong"),
            ("inflation_rate", None),
            ("retail_sales", None),
            ("unemployment_rate", "Moderate"),
        ],
    )


def test_weather_rollup_averages_temperatures_and_station_precipitation_totals(
    spark, tables
):
    jan_1 = datetime(2023, 1, 1)
    jan_2 = datetime(2023, 1, 2)
    readings = [
        make_reading(1, jan_1, temperature=99.0, precipitation=99.0),
        make_reading(2, jan_1, temperature=2.0, precipitation=1.0),
        make_reading(3, jan_2, temperature=-9999.0, precipitation=3.0),
        make_reading(4, jan_1, station_id=2, temperature=6.0, precipitation=10.0),
        make_reading(5, jan_1, station_id=3),
    ]
    assert_rows(
        QUERIES["weather_rollup"](spark, tables(weather_readings=readings)),
        "month readings stations mean_temp mean_precipitation mean_wind",
        [("01", 4, 3, 4, 7, None)],
    )


def test_baselines_are_scored_on_same_rows(spark, tables):
    sales = series([90.0] + [1.0] * 8 + [40.0, 60.0, 80.0, 100.0, 0.0])
    assert_rows(
        QUERIES["baseline_backtest"](spark, tables(retail_sales=sales)).where(
            FOOD_FILTER
        ),
        "method scored mape meets_target",
        [
            ("moving_avg_3m", 1, 40, False),
            ("prev_month", 1, 20, False),
            ("prev_year", 1, 10, True),
        ],
    )


def test_yearly_growth_and_gap_fill_use_calendar_months(spark, tables):
    data_dir = tables(
        retail_sales=series([10.0, None, 20.0], 2022) + series([15.0, 5.0, -1.0])
    )
    assert_rows(
        QUERIES["yearly_growth"](spark, data_dir).where(
            f"{FOOD_FILTER} AND year(month) = 2023"
        ),
        "month yoy_growth ytd_sales",
        [(JAN, 0.5, 15), (FEB, None, 20)],
    )
    assert_rows(
        QUERIES["sales_gap_fill"](spark, data_dir)
        .groupBy("category_445_sales", "filled")
        .count(),
        "filled category_445_sales count",
        [
            *((False, value, 1) for value in (5, 10, 15, 20)),
            (True, 10, 1),
            (True, 20, 9),
        ],
    )


def test_feed_revisions_health_and_flattened_payloads(spark, tables):
    def make_inflation_payload(payload_id: int, value: float, offset_days: int) -> dict:
        body = {"2023-01": {"inflation_rate": {"value": value}}}
        return payload(payload_id, body, FETCHED_AT + timedelta(offset_days))

    body = make_sales_body({"2023-01": {"CA": 15.0, "NY": 2.0, "TX": 4.0}})
    data_dir = tables(
        retail_sales=[make_sale(JAN, 10.0), make_sale(JAN, 4.0, state="TX")],
        sales_payloads=[payload(1, body), payload(1, body), payload(2, None)],
        macro_payloads=[
            make_inflation_payload(3, 2.0, 0),
            make_inflation_payload(2, 5.0, 1),
            make_inflation_payload(1, 3.0, 2),
        ],
        weather_payloads=[
            payload(1, make_weather_body(("CA", {"3": 1.0}), ("CA", {"03": 5.0})))
        ],
    )
    assert_rows(
        QUERIES["sales_revisions"](spark, data_dir).where(FOOD_FILTER),
        "added revised unchanged sales_before sales_after mean_revision_pct",
        [(1, 1, 1, 14, 21, 50)],
    )
    assert_rows(
        QUERIES["macro_revisions"](spark, data_dir),
        "indicator first_value latest_value value_range revision",
        [("inflation_rate", 2, 3, 3, 1)],
    )
    assert_rows(
        QUERIES["feed_health"](spark, data_dir),
        "feed payloads repeats accepted_rate records",
        [("macro", 3, 0, 1, 3), ("sales", 2, 1, 0.5, 3), ("weather", 1, 0, 1, 2)],
    )
    expected_by_query = {
        "flat_sales_payloads": (
            "state category_445_sales",
            [("CA", 15), ("NY", 2), ("TX", 4)],
        ),
        "flat_macro_payloads": ("payload_id inflation_rate", [(1, 3), (2, 5), (3, 2)]),
        "flat_weather_payloads": ("month mean_temp", [("03", 5)]),
    }
    for name, expected in expected_by_query.items():
        assert_rows(QUERIES[name](spark, data_dir), *expected)


def test_point_in_time_history_and_kpi_changes(spark, tables, output_dir):
    body = make_sales_body({"2023-01": {"CA": 15.0, "NY": 2.0, "TX": -1.0}})
    sales = [make_sale(JAN, 10.0, 7.0, state=state) for state in ("CA", "TX", "WA")]
    data_dir = tables(retail_sales=sales, sales_payloads=[payload(1, body)])
    between_snapshots = datetime(2025, 3, 15, 12)
    assert_rows(
        QUERIES["retail_mart_as_of"](spark, data_dir, output_dir).where(
            "state != 'WA'"
        ),
        "as_of state category_445_sales valid_from",
        [
            (between_snapshots, "CA", 10, PRE_LOAD_TIME),
            (between_snapshots, "TX", 10, PRE_LOAD_TIME),
            (POST_LOAD_TIME, "CA", 15, POST_LOAD_TIME),
            (POST_LOAD_TIME, "NY", 2, POST_LOAD_TIME),
            (POST_LOAD_TIME, "TX", 10, PRE_LOAD_TIME),
        ],
    )
    assert_rows(
        QUERIES["kpi_changes"](spark, data_dir, output_dir).where("kpi LIKE '%445%'"),
        "state kpi change value_before value_after difference",
        [
            ("CA", "category_445_sales", "revised", 10, 15, 5),
            ("NY", "category_445_sales", "added", None, 2, None),
            ("NY", "seasonal_index_445", "added", None, 1, None),
            ("TX", "category_445_sales", "dropped", 10, None, None),
            ("TX", "seasonal_index_445", "dropped", 1, None, None),
        ],
    )
