"""Sales shares by state within a retailer, and by retailer within a market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.domain import (
    NATIONAL_TOTAL_TEMPLATE,
    SALES_TEMPLATE,
    SALES_KEY,
    SHARE_TEMPLATE,
)
from shelfcast.functions.categories import per_category
from shelfcast.models.staging import positive_sales, valid_sales
from shelfcast.operators.ranking import with_rank_and_totals
from shelfcast.operators.reshape import unpivot_categories

MARKET_KEY = ("month", "state", "category")
# Absolute tolerance for rounding error in reported shares.
SHARE_TOLERANCE = 0.001


def state_share(sales_df: DataFrame) -> DataFrame:
    """Compute each state's share of retailer sales and flag mismatches in the reported share.

    The reported share is validated against the reported national total, which may include sales
    not attributed to any state. Each window partition holds one row per state, regardless of
    retailer size.
    """
    retailer_month_window = Window.partitionBy("retailer_id", "month")
    totals_df = sales_df.withColumns(
        per_category(
            "total_{}",
            lambda value: F.sum(value).over(retailer_month_window),
            SALES_TEMPLATE,
        )
    )
    unpivoted_df = unpivot_categories(
        totals_df,
        SALES_KEY,
        sales=SALES_TEMPLATE,
        states_total="total_{}",
        share=SHARE_TEMPLATE,
        total=NATIONAL_TOTAL_TEMPLATE,
    )
    share_error = F.abs(F.col("share") - F.try_divide("sales", "total"))
    return unpivoted_df.select(
        *SALES_KEY,
        "category",
        "sales",
        "states_total",
        F.try_divide("sales", "states_total").alias("computed_share"),
        (share_error > SHARE_TOLERANCE).alias("mismatch"),
    )


def market_share(sales_df: DataFrame) -> DataFrame:
    """Compute each retailer's market share and rank per month, state and category.

    Markets grow with the number of retailers, so oversized ones are ranked across multiple tasks.
    """
    return with_rank_and_totals(
        positive_sales(valid_sales(sales_df)), MARKET_KEY, "sales"
    ).select(
        *MARKET_KEY,
        "retailer_id",
        "sales",
        F.col("group_rows").alias("retailers"),
        (F.col("sales") / F.col("group_total")).alias("market_share"),
        F.col("rank").alias("market_rank"),
    )
