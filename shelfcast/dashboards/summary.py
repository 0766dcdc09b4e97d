"""Executive summary: sales, data quality and coverage by year and state, with subtotals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import SALES_TEMPLATE, SERIES_KEY
from shelfcast.functions.arithmetic import sum_or_zero
from shelfcast.functions.categories import category_column_names, per_category
from shelfcast.functions.columns import alias_columns
from shelfcast.models.marts import (
    DECREASE,
    INCREASE,
    RECOMMENDATION,
    with_recommendations,
)
from shelfcast.models.metrics import with_safety_stock
from shelfcast.models.staging import is_valid_sale
from shelfcast.operators.reshape import with_subtotals

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def build_executive_summary(sales: DataFrame) -> DataFrame:
    """Summarize row counts, exact retailer counts, invalid rows, valid sales and stock signals.

    Each series is pre-aggregated by year using the window's partitioning, so only the yearly
    aggregates are shuffled again.
    """
    is_valid = F.col("is_valid")

    def count_signals(signal: str) -> Column:
        return sum(
            F.count_if(F.col(name) == signal)
            for name in category_column_names(RECOMMENDATION)
        )

    additive_measures = {
        "invalid_rows": F.count_if(~is_valid),
        **per_category(
            "sales_{}",
            lambda value: sum_or_zero(F.when(is_valid, value)),
            SALES_TEMPLATE,
        ),
        "increase_signals": count_signals(INCREASE),
        "decrease_signals": count_signals(DECREASE),
    }
    series_years = (
        with_recommendations(
            with_safety_stock(sales.withColumn("is_valid", is_valid_sale()))
        )
        .groupBy(*SERIES_KEY, F.year("month").alias("year"))
        .agg(F.count("*").alias("row_count"), *alias_columns(additive_measures))
    )
    return _aggregate_by_period_and_state(
        series_years,
        retailers=F.count_distinct("retailer_id"),
        **{name: F.sum(name) for name in additive_measures},
    )


def estimate_coverage(sales: DataFrame) -> DataFrame:
    """Estimate distinct retailer and series counts, merging HLL sketches for the subtotals."""
    distinct_keys = {
        "retailers": F.col("retailer_id"),
        "series": F.xxhash64(*SERIES_KEY),
    }
    sketches = sales.groupBy("state", F.year("month").alias("year")).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(key, SKETCH_PRECISION).alias(name)
            for name, key in distinct_keys.items()
        ),
    )
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in distinct_keys
    }
    return _aggregate_by_period_and_state(sketches, **estimates)


def _aggregate_by_period_and_state(yearly: DataFrame, **measures: Column) -> DataFrame:
    periods = yearly.withColumn("period", F.lpad(F.col("year").cast("string"), 4, "0"))
    return with_subtotals(
        periods, ["period", "state"], row_count=F.sum("row_count"), **measures
    )
