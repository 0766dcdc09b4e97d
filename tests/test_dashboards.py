"""Test dashboard datasets on small synthetic inputs against hand-calculated values."""

from datetime import datetime, timedelta

import pytest

from shelfcast.dashboards import queries
from shelfcast.models.queries import technical_metrics
from tests.compare import assert_rows
from tests.tables import (
    LOADED_AT,
    make_climate_stats,
    make_forecast,
    make_indicators,
    month,
    payload,
    make_reading,
    report,
    make_sale,
    make_sales_body,
    series,
)

JAN, FEB, MAR, APR, MAY = map(month, range(5))
FOOD_FILTER = "category = '445'"


def make_confidence_rows(*values: float | None) -> list[dict]:
    return [
        make_indicators(month(n), consumer_confidence=value)
        for n, value in enumerate(values)
    ]


@pytest.fixture
def logged(tables):
    """Create a forecast log with January errors of 10%, 20% and 30%.

    The 30% forecast is issued late. No other forecast has a defined percentage error.
    """
    forecasts = [
        *[make_forecast(1, JAN, 110.0)] * 2,
        make_forecast(2, JAN, 80.0, model_name=" Blend "),
        make_forecast(3, JAN, 130.0, model_name=None, issued_at=datetime(2023, 1, 1)),
        make_forecast(4, JAN, None),
        make_forecast(5, FEB, 5.0),
        make_forecast(6, JAN, 7.0, state="ca"),
        make_forecast(7, None, 7.0),
        make_forecast(8, MAR, 9.0),
    ]
    return tables(
        retail_sales=series([100.0, 0.0]) + series([50.0], 2022), forecast_log=forecasts
    )


@pytest.fixture
def stocked(tables):
    """Create inventory data where April has mean demand 20, stddev 10 and improving sentiment."""
    reports = [
        report(1, APR, inventory_value=99.0),
        report(2, APR, inventory_value=20.0),
        report(3, MAR, inventory_value=10.0),
        report(4, FEB, inventory_value=-5.0),
        report(5, MAY, inventory_value=7.0),
        report(6, APR, inventory_value=1.0, category_code="445 "),
    ]
    return tables(
        retail_sales=series([10.0, 20.0, 30.0, 41.0]) + series([5.0], state="TX"),
        macro_indicators=make_confidence_rows(90.0, 90.0, 90.0, 91.0),
        business_performance=reports,
    )


def test_each_matched_forecast_is_scored_once(spark, logged):
    expected = [(1, 1, 10), (2, 1, 20), (3, 0, 30), (4, 1, None), (5, 2, None)]
    assert_rows(
        technical_metrics(spark, logged), "forecast_id horizon ape_445", expected
    )


def test_mape_by_month_and_by_category(spark, logged):
    by_month = [(JAN, "CA", 20, None), (FEB, "CA", None, None)]
    assert_rows(
        queries.forecast_mape(spark, logged), "month state mape_445 mape_448", by_month
    )
    by_category = [("445", 3, 20, False), ("448", 0, None, False)]
    result_df = queries.mape_by_category(spark, logged)
    assert_rows(result_df, "category forecasts mape meets_target", by_category)


def test_error_by_horizon_normalizes_model_names(spark, logged):
    assert_rows(
        queries.forecast_error_by_horizon(spark, logged),
        "model horizon forecasts mape bias_pct rmse",
        [("blend", 1, 2, 15, -5, 250**0.5), ("unknown", 0, 1, 30, 30, 30)],
    )


def test_forecast_lines_use_latest_on_time_non_null_forecast(spark, logged):
    assert_rows(
        queries.forecast_lines(spark, logged),
        "month states forecast_sales matched_states matched_forecast_sales actual_sales",
        [(JAN, 2, 87, 1, 80, 100), (FEB, 1, 5, 1, 5, 0), (MAR, 1, 9, 0, None, None)],
    )


def test_forecast_value_added_over_seasonal_naive_baseline(spark, logged):
    result_df = queries.forecast_value_added(spark, logged)
    assert_rows(
        result_df,
        "model forecasts mape naive_mape value_added",
        [("blend", 2, 15, 50, 35)],
    )


def test_champion_selection_requires_three_forecasts_and_breaks_ties_by_name(
    spark, tables
):
    values = [("b", 90.0), ("a", 110.0)] * 3 + [("exact", 100.0)] * 2
    forecasts = [
        make_forecast(n, JAN, value, model_name=name)
        for n, (name, value) in enumerate(values)
    ]
    data_dir = tables(retail_sales=series([100.0]), forecast_log=forecasts)
    result_df = queries.forecast_champions(spark, data_dir)
    assert_rows(
        result_df, "category model mape forecasts candidates", [("445", "a", 10, 3, 2)]
    )


def test_inventory_extract(spark, stocked):
    assert_rows(
        queries.inventory_extract(spark, stocked).where("state = 'CA'"),
        "month stock_recommendation_445 adjusted_safety_stock_445",
        [
            (JAN, "Maintain", None),
            (FEB, "Maintain", None),
            (MAR, "Increase", 1.96 * 50**0.5),
            (APR, "Increase", 19.6 * 1.1),
        ],
    )


def test_stock_heatmap_uses_global_latest_month(spark, stocked):
    assert_rows(
        queries.stock_heatmap(spark, stocked).where(FOOD_FILTER),
        "state increase_rows decrease_rows maintain_rows latest_increase latest_maintain",
        [("CA", 2, 0, 2, 1, 0), ("TX", 0, 0, 1, 0, 0)],
    )


def test_safety_stock_panel_uses_restated_stock_and_ignores_future_months(
    spark, stocked
):
    assert_rows(
        queries.safety_stock_panel(spark, stocked).where(FOOD_FILTER),
        "state month safety_stock adjusted_safety_stock stock_month current_stock",
        [("CA", APR, 19.6, 21.56, APR, 20), ("TX", JAN, None, None, None, None)],
    )


def test_stockout_risk_is_medium_when_stock_equals_demand(spark, stocked):
    assert_rows(
        queries.stockout_risk(spark, stocked),
        "month expected_demand shortfall risk",
        [
            (FEB, 10, None, "Unknown"),
            (MAR, 15, 5 + 1.96 * 50**0.5, "High"),
            (APR, 20, 19.6, "Medium"),
            (MAY, None, None, "Unknown"),
        ],
    )


def test_only_adjusted_safety_stock_covers_april_demand(spark, stocked):
    assert_rows(
        queries.safety_stock_backtest(spark, stocked),
        "category row_count service_level adjusted_service_level unmet_sales meets_target",
        [("445", 2, 0, 0.5, 15 - 1.96 * 50**0.5, False), ("448", 2, 1, 1, 0, True)],
    )


def test_turnover_excludes_negative_inventory_and_months_without_sales(spark, stocked):
    assert_rows(
        queries.inventory_turnover(spark, stocked),
        "year months total_sales mean_inventory turnover days_of_stock",
        [(2023, 2, 71, 15, 28.4, 365 / 28.4)],
    )


def test_missing_month_ends_recommendation_streak(spark, tables):
    sales = series([1.0, 2.0, 10.0, 100.0, None, 1e3, 1e4])
    assert_rows(
        queries.recommendation_streaks(spark, tables(retail_sales=sales)),
        "start_month months recommendation total_sales ongoing",
        [(MAR, 2, "Increase", 110, False), (month(5), 2, "Increase", 11_000, True)],
    )


def test_backfilled_and_revised_months_change_recommendations(spark, tables):
    sales = [
        row
        for s in ("CA", "NY", "TX")
        for row in series([None, 10.0, 11.0, 50.0], state=s)
    ]
    body = make_sales_body(
        {"2023-01": {"CA": 90.0}, "2023-04": {"NY": 1.0}, "2023-05": {"NY": 999.0}}
    )
    data_dir = tables(retail_sales=sales, sales_payloads=[payload(1, body)])
    assert_rows(
        queries.recommendation_changes(spark, data_dir).where(FOOD_FILTER),
        "state month recommendation_before recommendation_after sales_revised",
        [
            ("CA", APR, "Increase", "Maintain", False),
            ("NY", APR, "Increase", "Decrease", True),
        ],
    )


def test_partition_size_stays_bounded_with_many_revised_series(
    spark, tables, tiny_tasks
):
    states = [first + second for first in "ABCDEF" for second in "ABCDE"]
    sales = [
        row for state in states for row in series([None, 10.0, 11.0, 50.0], state=state)
    ]
    body = make_sales_body({"2023-04": dict.fromkeys(states, 1.0)})
    data_dir = tables(retail_sales=sales, sales_payloads=[payload(1, body)])
    changes_df = queries.recommendation_changes(spark, data_dir).where(FOOD_FILTER)
    result_pdf = changes_df.selectExpr(
        "state", "spark_partition_id() AS task"
    ).toPandas()
    assert sorted(result_pdf.state) == states
    assert result_pdf.task.value_counts().max() <= 3


def test_joins_sales_with_macro_indicators(spark, tables):
    sales = [*series([0.0, 50.0, 75.0, -1.0, 25.0], clothing=0.0)]
    data_dir = tables(
        retail_sales=sales,
        macro_indicators=make_confidence_rows(90.0, None, None, 95.0),
    )
    assert_rows(
        queries.economic_impact(spark, data_dir),
        "month category_445_sales consumer_confidence",
        [(JAN, 0, 90), (FEB, 50, 90), (MAR, 75, None)],
    )
    assert_rows(
        queries.sales_index(spark, data_dir),
        "month sales_index consumer_confidence",
        [(JAN, 0, 90), (FEB, 100, 90), (MAR, 150, None), (MAY, 50, None)],
    )


def test_correlations_use_complete_pairs_and_require_nonzero_variance(spark, tables):
    sales = series([1.0, 2.0, 3.0, 9.0])
    data_dir = tables(
        retail_sales=sales, macro_indicators=make_confidence_rows(1.0, 3.0, 2.0)
    )
    assert_rows(
        queries.correlation_matrix(spark, data_dir).where(
            "variable_x = 'category_445_sales'"
        ),
        "variable_y pairs correlation",
        [
            ("category_445_sales", 4, 1),
            ("category_448_sales", 4, None),
            ("consumer_confidence", 3, 0.5),
            ("inflation_rate", 0, None),
            ("unemployment_rate", 0, None),
        ],
    )


def test_sales_growth_by_sentiment_regime(spark, tables):
    sales = series([10.0, 20.0, 10.0, 15.0])
    indicators = make_confidence_rows(5.0, 5.0, 5.0, 6.0, 4.0)
    assert_rows(
        queries.macro_regime_sales(
            spark, tables(retail_sales=sales, macro_indicators=indicators)
        ),
        "start_month end_month consumer_sentiment_trend sales_rows mean_growth_445",
        [
            (JAN, MAR, "Stable", 3, 0.25),
            (APR, APR, "Improving", 1, 0.5),
            (MAY, MAY, "Declining", 0, None),
        ],
    )


def test_joins_sales_with_weather(spark, tables):
    temperatures = [4.0, 10.0, -9999.0]
    data_dir = tables(
        retail_sales=[
            make_sale(month(0, 2022), 10.0),
            make_sale(JAN, 30.0),
            make_sale(JAN, 0.0, retailer_id=2),
        ],
        weather_stats=[
            make_climate_stats("CA", 1, mean_temp=5.0),
            make_climate_stats("CA", 3),
            make_climate_stats("ca", 2),
        ],
        weather_readings=[
            make_reading(n, datetime(2023, 1, n + 1), temperature=t)
            for n, t in enumerate(temperatures)
        ],
    )
    assert_rows(
        queries.weather_lookup(spark, data_dir),
        "month mean_temp",
        [("01", 5), ("03", 1)],
    )
    assert_rows(
        queries.weather_scatter(spark, data_dir).where(FOOD_FILTER),
        "month_number mean_temp row_count mean_sales mean_seasonal_index",
        [(1, 5, 3, 40 / 3, 1.25)],
    )
    assert_rows(
        queries.weather_anomaly_sales(spark, data_dir),
        "month observed_temp temp_anomaly yoy_growth_445 yoy_growth_448",
        [(JAN, 7, 2, 2, 0)],
    )


def test_quartiles_are_interpolated(spark, tables):
    sales = [*series([0.0, 10.0, 7.0], 2022), *series([10.0, 50.0, -1.0])]
    assert_rows(
        queries.season_box(spark, tables(retail_sales=sales)).where(FOOD_FILTER),
        "season row_count min_sales q1 median q3 max_sales",
        [("Spring", 1, 7, 7, 7, 7, 7), ("Winter", 4, 0, 7.5, 10, 20, 50)],
    )


def test_summary_counts_distinct_retailers_and_includes_signals_from_invalid_rows(
    spark, tables
):
    sales = series([10.0, 11.0, -5.0]) + series([4.0], state="TX")
    assert_rows(
        queries.executive_summary(spark, tables(retail_sales=sales)).where(
            "period = 'ALL'"
        ),
        "state row_count retailers invalid_rows sales_445 decrease_signals",
        [("ALL", 4, 1, 1, 25, 1), ("CA", 3, 1, 1, 21, 1), ("TX", 1, 1, 0, 4, 0)],
    )


def test_business_ratios_use_complete_pairs(spark, tables):
    def make_decision_times(hours: float) -> dict:
        decided_at = LOADED_AT + timedelta(hours=hours)
        return {"decision_request_time": LOADED_AT, "decision_made_time": decided_at}

    reports = [
        report(
            1, JAN, total_carrying_cost=5.0, inventory_value=50.0, stockout_events=2
        ),
        report(
            2,
            JAN,
            state="TX",
            total_carrying_cost=7.0,
            stockout_events=0,
            **make_decision_times(1.5),
        ),
        report(
            3,
            JAN,
            state="NY",
            lost_sales_value=1.0,
            total_demand=0.0,
            **make_decision_times(-1),
        ),
    ]
    assert_rows(
        queries.business_kpis(spark, tables(business_performance=reports)),
        "reports carrying_cost stockout_rate carrying_cost_rate lost_sales_rate decision_hours",
        [(3, 12, 0.5, 0.1, None, 1.5)],
    )


def test_reduction_target_is_inclusive(spark, tables):
    reports = [
        report(
            1,
            month(-12),
            total_carrying_cost=0.0,
            stockout_events=4,
            labor_hours_actual=9.0,
        ),
        report(2, JAN, total_carrying_cost=3.0, stockout_events=2),
        report(3, FEB, stockout_events=9),
    ]
    assert_rows(
        queries.business_targets(spark, tables(business_performance=reports)),
        "measure year pairs reduction meets_target",
        [("carrying_cost", 2023, 1, None, False), ("stockouts", 2023, 1, 0.5, True)],
    )
