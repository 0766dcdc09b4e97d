"""Test the data quality checks on small synthetic inputs against hand-computed counts."""

from datetime import timedelta

from shelfcast.quality import queries
from tests.compare import assert_rows
from tests.tables import (
    LOADED_AT,
    make_climate_stats,
    make_forecast,
    make_indicators,
    month,
    make_reading,
    report,
    make_sale,
    series,
)

JAN, FEB = month(0), month(1)


def test_declared_tests_flag_valid_climate_data_and_corrected_tests_only_invalid(
    spark, tables
):
    weather = [
        make_climate_stats("CA", n, mean_temp=value)
        for n, value in [(9, 25.0), (10, 1.0), (13, -1.0)]
    ]
    data_dir = tables(weather_stats=weather, business_performance=[report(1, None)] * 2)
    declared_df = queries.declared_tests(spark, data_dir)
    assert dict(declared_df.groupBy("test").count().collect()) == dict(
        accepted_values=4, not_null=31
    )
    assert_rows(
        declared_df.where("status = 'fail'"),
        "subject column_name test failures",
        [
            ("business_performance", "month", "not_null", 2),
            ("staged_weather", "month", "accepted_values", 2),
            ("staged_weather", "temp_category", "accepted_values", 2),
        ],
    )
    corrected_df = queries.corrected_tests(spark, data_dir).where("status = 'fail'")
    assert_rows(
        corrected_df, "subject column_name failures", [("staged_weather", "month", 1)]
    )


def test_unique_key_checks_distinguish_duplicates_from_conflicts_including_null_keys(
    spark, tables
):
    reports = [
        *[report(1, JAN)] * 2,
        report(2, None),
        report(3, None),
        report(4, JAN, state="ca"),
    ]
    data_dir = tables(business_performance=reports)
    assert_rows(
        queries.unique_key_checks(spark, data_dir).where("row_count > 0"),
        "row_count distinct_keys repeated_keys conflicting_keys status",
        [(5, 3, 2, 1, "fail")],
    )


def test_orphan_rows_exclude_null_keys_and_include_duplicates(spark, tables):
    forecasts = [
        make_forecast(1, JAN, 1.0),
        make_forecast(2, None, 1.0),
        *[make_forecast(3, JAN, 1.0, state="ca")] * 2,
    ]
    data_dir = tables(
        retail_sales=series([1.0, 2.0]),
        macro_indicators=[make_indicators(JAN)],
        weather_stats=[make_climate_stats("CA", 1), make_climate_stats("CA", 2)],
        forecast_log=forecasts,
    )
    assert_rows(
        queries.relationship_checks(spark, data_dir),
        "child parent null_key_rows checked_rows orphan_rows orphan_keys status",
        [
            ("business_performance", "retail_sales", 0, 0, 0, 0, "pass"),
            ("forecast_log", "retail_sales", 1, 3, 2, 1, "fail"),
            ("retail_sales", "macro_indicators", 0, 2, 1, 1, "fail"),
            ("retail_sales", "weather_stats", 0, 2, 0, 0, "pass"),
        ],
    )


def test_range_checks_use_inclusive_bounds_and_skip_nulls(spark, tables):
    temperatures = [-30.0, 45.0, 45.1, -9999.0, None]
    readings = [
        make_reading(n, LOADED_AT, temperature=value)
        for n, value in enumerate(temperatures)
    ]
    assert_rows(
        queries.range_checks(spark, tables(weather_readings=readings)).where(
            "checked > 0"
        ),
        "column_name checked too_low too_high status",
        [("temperature", 4, 1, 1, "fail")],
    )


def test_business_rule_checks_detect_each_violation(spark, tables):
    costs = {"storage_cost": 1.0, "insurance_cost": 2.0, "obsolescence_cost": 3.0}
    reports = [
        report(0, JAN, inventory_value=0.0, lost_sales_value=1.0),
        report(1, JAN, total_carrying_cost=6.005, **costs),
        *[report(2, JAN, total_carrying_cost=6.02, inventory_value=-1.0, **costs)] * 2,
        report(3, JAN, lost_sales_value=2.0, total_demand=1.0, stockout_events=0),
        report(
            4,
            JAN,
            decision_request_time=LOADED_AT,
            decision_made_time=LOADED_AT - timedelta(1),
        ),
        report(5, JAN, category_code="445 "),
    ]
    assert_rows(
        queries.business_rule_checks(spark, tables(business_performance=reports)),
        "report_id rule",
        [
            (2, "cost_sum"),
            (2, "negative_inventory"),
            (3, "loss_above_demand"),
            (3, "loss_without_stockout"),
            (4, "decision_order"),
            (5, "bad_key"),
        ],
    )


def test_quarantine_flags_are_independent(spark, tables):
    sales = [
        make_sale(JAN, 0.0, category_445_share=1.0),
        make_sale(JAN, -1.0, state="tx"),
        make_sale(FEB, 1.0, category_448_share=1.1),
    ]
    assert_rows(
        queries.sales_quarantine(spark, tables(retail_sales=sales)),
        "state negative_sales share_above_one bad_state",
        [("CA", False, True, False), ("tx", True, False, True)],
    )


def test_outlier_detection_requires_twelve_months_and_nonzero_spread(spark, tables):
    values = [50.0] * 4 + [100.0] * 4 + [200.0] * 3 + [100.0 * 2**6]
    sales = (
        series(values)
        + series(values[1:], state="TX")
        + series([1.0] * 12 + [1e6], state="NY")
    )
    assert_rows(
        queries.sales_outliers(spark, tables(retail_sales=sales)),
        "state month typical_sales score",
        [("CA", month(11), 100, 0.6745 * 6)],
    )
