"""Intermediate models of the sales series: growth, seasonality, demand and safety stock."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import (
    CATEGORIES,
    SALES_TEMPLATE,
    SALES_COLUMNS,
    SALES_KEY,
    SHARE_TEMPLATE,
)
from shelfcast.functions.arithmetic import growth
from shelfcast.functions.categories import category_column_names, per_category
from shelfcast.functions.dates import month_index
from shelfcast.models.staging import valid_sales
from shelfcast.operators.reshape import unpivot_categories
from shelfcast.operators.series import SALES_SERIES, MonthlySeries
from shelfcast.operators.trailing import with_trailing_moments

PREVIOUS_SALES = "prev_month_{}_sales"
GROWTH = "mom_growth_{}"
MOVING_AVERAGE = "moving_avg_{}_3m"
SEASONAL_INDEX = "seasonal_index_{}"
MEAN_DEMAND = "avg_monthly_{}_sales"
DEMAND_STDDEV = "std_monthly_{}_sales"
SAFETY_STOCK = "safety_stock_{}"
INVENTORY_METRICS = (
    *SALES_KEY,
    *category_column_names(SALES_TEMPLATE, MEAN_DEMAND, DEMAND_STDDEV),
    *category_column_names(SAFETY_STOCK),
)

MOVING_AVERAGE_ROWS = 3
DEMAND_HISTORY_ROWS = 12
# Standard deviations of demand to hold in stock for a 95 percent service level.
SERVICE_FACTOR = 1.96


def retail_metrics(sales: DataFrame) -> DataFrame:
    """Compute growth, moving average and seasonal index for each valid sales row.

    Invalid rows are dropped first, so growth is measured against the previous valid row.
    """
    moving_mean = partial(SALES_SERIES.moving_mean, rows=MOVING_AVERAGE_ROWS)
    return (
        valid_sales(sales)
        .withColumns(
            per_category(PREVIOUS_SALES, SALES_SERIES.previous, SALES_TEMPLATE)
            | per_category(MOVING_AVERAGE, moving_mean, SALES_TEMPLATE)
        )
        .withColumns(
            per_category(GROWTH, growth, SALES_TEMPLATE, PREVIOUS_SALES)
            | per_category(SEASONAL_INDEX, F.try_divide, SALES_TEMPLATE, MOVING_AVERAGE)
        )
        .select(
            *SALES_KEY,
            *category_column_names(SALES_TEMPLATE, SHARE_TEMPLATE, PREVIOUS_SALES),
            *category_column_names(GROWTH),
            *category_column_names(MOVING_AVERAGE),
            *category_column_names(SEASONAL_INDEX),
        )
    )


def with_safety_stock(
    sales: DataFrame,
    rows: int = DEMAND_HISTORY_ROWS,
    service_factor: float = SERVICE_FACTOR,
    series: MonthlySeries = SALES_SERIES,
) -> DataFrame:
    """Add the mean and standard deviation of preceding sales, and the resulting safety stock."""
    output_cols = {
        SALES_TEMPLATE.format(category): (
            MEAN_DEMAND.format(category),
            DEMAND_STDDEV.format(category),
        )
        for category in CATEGORIES
    }
    return with_trailing_moments(sales, series, output_cols, rows).withColumns(
        per_category(
            SAFETY_STOCK, lambda stddev: service_factor * stddev, DEMAND_STDDEV
        )
    )


def inventory_metrics(sales: DataFrame) -> DataFrame:
    """Compute trailing demand statistics and safety stock for all rows, including invalid ones."""
    return with_safety_stock(sales).select(*INVENTORY_METRICS)


def yearly_growth(sales: DataFrame) -> DataFrame:
    """Compute year-over-year growth and year-to-date sales for valid rows.

    Both use calendar dates rather than row offsets, so missing months don't misalign them.
    """
    ytd_window = SALES_SERIES.in_order(F.year("month"))
    growth_df = (
        valid_sales(sales)
        .withColumns(
            per_category("prior_{}", SALES_SERIES.year_earlier, SALES_TEMPLATE)
        )
        .withColumns(
            per_category("growth_{}", growth, SALES_TEMPLATE, "prior_{}")
            | per_category(
                "ytd_{}", lambda value: F.sum(value).over(ytd_window), SALES_TEMPLATE
            )
            | {"ytd_months": F.row_number().over(ytd_window)}
        )
    )
    return unpivot_categories(
        growth_df,
        SALES_KEY,
        sales=SALES_TEMPLATE,
        prior_year_sales="prior_{}",
        yoy_growth="growth_{}",
        ytd_sales="ytd_{}",
        ytd_months="ytd_months",
    )


def fill_sales_gaps(sales: DataFrame) -> DataFrame:
    """Forward-fill missing months in each series from the last valid month."""
    months_to_next = month_index(SALES_SERIES.following("month")) - month_index("month")
    return (
        valid_sales(sales)
        .withColumn("months_covered", F.coalesce(months_to_next, F.lit(1)))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("months_covered") - 1))
        )
        .withColumn("source_month", F.col("month"))
        .withColumns(
            {"month": F.add_months("month", "offset"), "filled": F.col("offset") > 0}
        )
        .select(*SALES_KEY, *SALES_COLUMNS, "source_month", "filled")
    )
