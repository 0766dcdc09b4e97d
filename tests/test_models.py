"""Test model edge cases against hand-calculated values."""

from datetime import date, timedelta
from math import sqrt

import pytest

from shelfcast.models import queries
from shelfcast.models.catalog import Catalog
from shelfcast.models.staging import staged_sales, staged_weather, valid_sales
from shelfcast.quality.queries import sales_quarantine, source_freshness
from shelfcast.sources.literals import create_literal_table
from shelfcast.sources.readers import read_source
from shelfcast.sources.schemas import RETAIL_SALES, SALES_MEASURES
from shelfcast.sources.stored import StoredTable
from tests.compare import assert_same_rows
from tests.tables import (
    LOADED_AT,
    make_climate_stats,
    column,
    make_indicators,
    month,
    make_sale,
    series,
)


def test_sales_row_is_labeled_with_first_failed_quality_check(spark, tables):
    rows = [
        make_sale(month(0), 0.0, category_445_share=1.0, category_448_share=-0.5),
        make_sale(month(1), 5.0, -0.01, category_445_share=2.0),
        make_sale(month(2), 5.0, category_448_share=1.01),
    ]
    labels = column(
        queries.staged_sales(spark, tables(retail_sales=rows)), "data_quality_check"
    )
    assert labels == ["Valid", "Invalid negative sales", "Invalid share > 1"]


def test_null_measures_fall_through_to_default_label(spark):
    schema = ", ".join(f"{name} double" for name in SALES_MEASURES)
    sales_df = create_literal_table(spark, [[None] * 6], schema)
    assert staged_sales(sales_df).first().data_quality_check == "Valid"
    assert valid_sales(sales_df).count() == 1
    weather_df = create_literal_table(
        spark, [(None, None)], "mean_temp double, mean_precipitation double"
    )
    assert staged_weather(weather_df).first()[2:] == ("Hot", "Heavy")


def test_boundary_values_fall_in_upper_bucket(spark, tables):
    boundary_values = [
        (-0.1, -1.0),
        (0.0, 0.0),
        (10.0, 49.9),
        (20.0, 50.0),
        (30.0, 100.0),
    ]
    rows = [
        make_climate_stats(
            "CA", month_number, mean_temp=temperature, mean_precipitation=precipitation
        )
        for month_number, (temperature, precipitation) in enumerate(
            boundary_values, start=1
        )
    ]
    staged_df = queries.staged_weather(spark, tables(weather_stats=rows))
    assert column(staged_df, "temp_category") == [
        "Very Cold",
        "Cold",
        "Mild",
        "Warm",
        "Hot",
    ]
    precipitation_categories = column(staged_df, "precipitation_category")
    assert precipitation_categories == ["Light", "None", "Light", "Moderate", "Heavy"]


def test_indicators_forward_fill_one_row_and_trends_use_three_row_window(spark, tables):
    values = [None, 10.0, None, None, 40.0, 10.0, 5.0, 5.0]
    rows = [
        make_indicators(month(2 * n), consumer_confidence=value)
        for n, value in enumerate(values)
    ]
    trends_df = queries.macro_trends(spark, tables(macro_indicators=rows))
    assert column(trends_df, "consumer_confidence") == [
        None,
        10,
        10,
        None,
        40,
        10,
        5,
        5,
    ]
    assert column(trends_df, "confidence_3m_avg") == [
        None,
        10,
        10,
        10,
        20,
        20,
        55 / 3,
        15,
    ]
    expected = [*["Stable"] * 4, "Improving", "Stable", "Stable", "Declining"]
    assert column(trends_df, "consumer_sentiment_trend") == expected


def test_growth_skips_invalid_and_missing_months(spark, tables):
    data_dir = tables(retail_sales=series([0.0, 10.0, -1.0, None, 20.0, 30.0]))
    metrics_df = queries.retail_metrics(spark, data_dir)
    assert column(metrics_df, "mom_growth_445") == [None, None, 1.0, 0.5]
    assert column(metrics_df, "moving_avg_445_3m") == [0.0, 5.0, 10.0, 20.0]
    assert column(metrics_df, "seasonal_index_445") == [None, 2.0, 2.0, 1.5]


def test_sentiment_adjusts_safety_stock_but_not_recommendations(spark, tables):
    indicators = [
        make_indicators(month(n), consumer_confidence=float(n)) for n in range(-1, 3)
    ]
    data_dir = tables(
        retail_sales=series([10.0, 20.0, 29.0, -99.0]), macro_indicators=indicators
    )
    mart_df = queries.inventory_mart(spark, data_dir)
    assert column(mart_df, "avg_monthly_445_sales")[:3] == [None, 10.0, 15.0]
    assert column(mart_df, "adjusted_safety_stock_445")[:3] == pytest.approx(
        [None, None, 1.1 * 1.96 * sqrt(50)]
    )
    assert column(mart_df, "stock_recommendation_445") == ["Maintain"] * 2 + [
        "Increase",
        "Decrease",
    ]


def test_constant_series_recommends_maintain_despite_rounding_error(spark, tables):
    mart_df = queries.inventory_mart(spark, tables(retail_sales=series([0.1] * 15)))
    assert set(column(mart_df, "stock_recommendation_445")) == {"Maintain"}


def test_weather_features_require_indicators_in_same_year(spark, tables):
    data_dir = tables(
        retail_sales=[
            make_sale(date(2022, 1, 1), 1.0),
            make_sale(date(2023, 1, 1), 2.0),
        ],
        macro_indicators=[make_indicators(month(n)) for n in (5, 6, 7)],
        weather_stats=[make_climate_stats("CA", 1, mean_temp=15.0)],
    )
    features_df = queries.forecast_features(spark, data_dir)
    assert column(features_df, "is_cold") == column(features_df, "is_mild") == [None, 1]
    duplicated_df = queries.forecast_features_repeated(spark, data_dir)
    assert column(duplicated_df, "year") == [2022, 2023, 2023, 2023]
    assert_same_rows(duplicated_df.distinct(), features_df)


def test_replacing_source_rebuilds_only_downstream_models(spark, awkward_dir):
    catalog = Catalog(spark, awkward_dir)
    assert not catalog["retail_mart"].isEmpty()
    empty_sales_catalog = catalog.replacing(
        {"retail_sales": catalog["retail_sales"].limit(0)}
    )
    assert empty_sales_catalog["retail_mart"].isEmpty()
    assert empty_sales_catalog["staged_macro"] is catalog["staged_macro"]


def test_freshness_thresholds_are_exclusive(spark, tables):
    ages = [
        timedelta(hours=hours, seconds=offset)
        for hours in (1, 24, 48)
        for offset in (-1, 0, 1)
    ]
    data_dir = tables(retail_sales=series([1.0]))
    checks_df = source_freshness(spark, data_dir, [LOADED_AT + age for age in ages])
    sales_checks_df = checks_df.where("source = 'retail_sales'")
    assert column(sales_checks_df, "status", "checked_at") == ["pass"] * 5 + [
        "warn"
    ] * 3 + ["error"]
    assert column(sales_checks_df, "meets_target", "checked_at") == [True] + [False] * 8
    never_loaded_df = checks_df.where("source = 'weather_stats'")
    assert set(column(never_loaded_df, "status", "checked_at")) == {"error"}


def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, awkward_dir, output_dir
):
    sales_quarantine(spark, awkward_dir, output_dir)
    clean_df = StoredTable(spark, f"{output_dir}/clean_sales").read()
    quarantine_df = StoredTable(spark, f"{output_dir}/quarantined_sales").read()
    combined_df = clean_df.union(quarantine_df.select(*clean_df.columns))
    assert_same_rows(combined_df, read_source(spark, awkward_dir, RETAIL_SALES))
