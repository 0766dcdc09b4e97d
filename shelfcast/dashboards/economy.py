"""Economic impact datasets relating sales to consumer confidence, unemployment and inflation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import HEADLINE_INDICATORS, SALES_COLUMNS, SALES_KEY
from shelfcast.functions.arithmetic import ratio_of_sums, sum_or_zero
from shelfcast.functions.categories import per_category
from shelfcast.functions.columns import alias_columns
from shelfcast.models.metrics import GROWTH
from shelfcast.models.staging import valid_sales
from shelfcast.operators.correlation import compute_correlations
from shelfcast.operators.lookups import join_monthly
from shelfcast.operators.series import ECONOMY_SERIES, MonthlySeries


def economic_impact(sales: DataFrame, staged_macro: DataFrame) -> DataFrame:
    """Inner join valid sales to the headline economic indicators on month."""
    filtered_sales = valid_sales(sales).select(*SALES_KEY, *SALES_COLUMNS)
    return join_monthly(filtered_sales, staged_macro, HEADLINE_INDICATORS, "inner")


def compute_sales_index(sales: DataFrame, staged_macro: DataFrame) -> DataFrame:
    """Index each retailer's monthly sales to its first month with positive sales (base 100)."""
    totals = (
        valid_sales(sales)
        .groupBy("retailer_id", "month")
        .agg(F.sum(sum(map(F.col, SALES_COLUMNS))).alias("total_sales"))
    )
    active_month = F.when(F.col("total_sales") > 0, F.col("month"))
    base_sales = F.min_by("total_sales", active_month).over(
        MonthlySeries(["retailer_id"]).whole()
    )
    indexed = totals.withColumn("sales_index", 100 * F.col("total_sales") / base_sales)
    return join_monthly(
        indexed, staged_macro, ["consumer_confidence", "unemployment_rate"]
    )


def correlation_matrix(sales: DataFrame, staged_macro: DataFrame) -> DataFrame:
    """Compute pairwise correlations of category sales and indicators over valid sales rows."""
    return compute_correlations(
        valid_sales(sales), SALES_COLUMNS, staged_macro, HEADLINE_INDICATORS
    )


def compute_sentiment_regimes(
    macro_trends: DataFrame, retail_metrics: DataFrame
) -> DataFrame:
    """Compute mean sales growth for each period of improving, declining or stable sentiment."""
    trend = "consumer_sentiment_trend"
    months = macro_trends.select(
        "month", trend, ECONOMY_SERIES.run_of_rows(trend).alias("spell")
    )
    monthly_growth = retail_metrics.groupBy("month").agg(
        F.count("*").alias("sales_rows"),
        *alias_columns(
            per_category("sum_{}", F.sum, GROWTH)
            | per_category("count_{}", F.count, GROWTH)
        ),
    )
    mean_growth = per_category("mean_growth_{}", ratio_of_sums, "sum_{}", "count_{}")
    return (
        months.join(monthly_growth, "month", "left")
        .groupBy(trend, "spell")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").alias("months"),
            sum_or_zero("sales_rows").alias("sales_rows"),
            *alias_columns(mean_growth),
        )
        .select("start_month", "end_month", trend, "months", "sales_rows", *mean_growth)
    )
