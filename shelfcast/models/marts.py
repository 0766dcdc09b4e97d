"""Data marts for retail analysis and inventory planning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import (
    HEADLINE_INDICATORS,
    SALES_TEMPLATE,
    SALES_COLUMNS,
    SALES_KEY,
)
from shelfcast.functions.categories import category_column_names, per_category
from shelfcast.functions.columns import first_match
from shelfcast.models.metrics import GROWTH, MEAN_DEMAND, SAFETY_STOCK, SEASONAL_INDEX
from shelfcast.operators.lookups import join_climate, join_monthly
from shelfcast.sources.stored import publish

ADJUSTED_SAFETY_STOCK = "adjusted_safety_stock_{}"
RECOMMENDATION = "stock_recommendation_{}"

INCREASE, DECREASE, MAINTAIN = RECOMMENDATIONS = ("Increase", "Decrease", "Maintain")
CLIMATE_BANDS = ("temp_category", "precipitation_category")
CLIMATE_LEVELS = ("mean_temp", "mean_precipitation")

# Safety stock multipliers for improving and declining consumer sentiment.
IMPROVING_FACTOR = 1.1
DECLINING_FACTOR = 0.9


def retail_mart(
    retail_metrics: DataFrame, staged_macro: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Join the growth and seasonality of each valid sales row with macro and climate data."""
    sales_df = retail_metrics.select(
        *SALES_KEY,
        *SALES_COLUMNS,
        *category_column_names(GROWTH),
        *category_column_names(SEASONAL_INDEX)
    )
    enriched_df = join_monthly(sales_df, staged_macro, HEADLINE_INDICATORS)
    return join_climate(enriched_df, staged_weather, [*CLIMATE_LEVELS, *CLIMATE_BANDS])


def inventory_mart(
    inventory_metrics: DataFrame, macro_trends: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Build the stock plan for every sales row, with climate bands for context."""
    plan_df = join_climate(
        stock_plan(inventory_metrics, macro_trends), staged_weather, CLIMATE_BANDS
    )
    decision_cols = [
        *category_column_names(ADJUSTED_SAFETY_STOCK),
        *category_column_names(RECOMMENDATION),
    ]
    return plan_df.select(
        *(name for name in plan_df.columns if name not in decision_cols), *decision_cols
    )


def stock_plan(inventory_metrics: DataFrame, macro_trends: DataFrame) -> DataFrame:
    """Add consumer sentiment, sentiment-adjusted safety stock and stock recommendations."""
    return with_recommendations(
        with_adjusted_safety_stock(inventory_metrics, macro_trends)
    )


def with_adjusted_safety_stock(
    inventory_metrics: DataFrame, macro_trends: DataFrame
) -> DataFrame:
    """Join monthly consumer sentiment and scale the safety stock according to its trend."""
    sentiment_cols = ["consumer_confidence", "consumer_sentiment_trend"]
    return join_monthly(inventory_metrics, macro_trends, sentiment_cols).withColumns(
        per_category(ADJUSTED_SAFETY_STOCK, _adjust_for_sentiment, SAFETY_STOCK)
    )


def with_recommendations(inventory_metrics: DataFrame) -> DataFrame:
    """Recommend a stock change where sales differ from mean demand by more than safety stock."""
    return inventory_metrics.withColumns(
        per_category(
            RECOMMENDATION, _recommendation, SALES_TEMPLATE, MEAN_DEMAND, SAFETY_STOCK
        )
    )


def publish_mart(mart_df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the mart, partitioned by year, and read it back."""
    return publish(mart_df, path, partition_by=F.year("month"))


def _adjust_for_sentiment(safety_stock: Column) -> Column:
    trend = F.col("consumer_sentiment_trend")
    return safety_stock * (
        F.when(trend == "Improving", IMPROVING_FACTOR)
        .when(trend == "Declining", DECLINING_FACTOR)
        .otherwise(1.0)
    )


def _recommendation(sales: Column, usual: Column, safety_stock: Column) -> Column:
    conditions = {
        INCREASE: sales > usual + safety_stock,
        DECREASE: sales < usual - safety_stock,
    }
    return first_match(conditions, default=MAINTAIN)
