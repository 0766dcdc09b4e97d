"""The forecast accuracy model used by all accuracy dashboards."""

from pyspark.sql import DataFrame

from shelfcast.domain import CATEGORIES, FORECAST_TEMPLATE, SALES_TEMPLATE, SALES_KEY
from shelfcast.functions.arithmetic import percentage_error
from shelfcast.functions.categories import category_column_names, per_category
from shelfcast.functions.columns import alias_columns
from shelfcast.functions.dates import month_index
from shelfcast.operators.lookups import join_sales

ACTUAL_SALES = "actual_{}_sales"
PERCENTAGE_ERROR = "ape_{}"


def technical_metrics(forecast_log: DataFrame, sales: DataFrame) -> DataFrame:
    """Deduplicate the forecast log and add actual sales and percentage errors."""
    return with_actuals(forecast_log.distinct(), sales)


def with_actuals(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Join batch or streaming forecasts to actual sales and compute percentage errors.

    Forecasts with no matching sales row are dropped. ``horizon`` is the number of calendar months
    from the issue date to the forecast month, so it is at least 1 for a forecast issued on time.
    """
    actuals = sales.select(
        *SALES_KEY,
        *alias_columns(
            {
                ACTUAL_SALES.format(category): SALES_TEMPLATE.format(category)
                for category in CATEGORIES
            }
        ),
    )
    return join_sales(forecasts, actuals).select(
        "forecast_id",
        *SALES_KEY,
        "model_name",
        "issued_at",
        (month_index("month") - month_index("issued_at")).alias("horizon"),
        *category_column_names(FORECAST_TEMPLATE),
        *category_column_names(ACTUAL_SALES),
        *alias_columns(
            per_category(
                PERCENTAGE_ERROR, percentage_error, ACTUAL_SALES, FORECAST_TEMPLATE
            )
        ),
    )
