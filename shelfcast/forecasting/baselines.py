"""Naive baseline forecasts for benchmarking models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import MAPE_TARGET, SALES_TEMPLATE
from shelfcast.functions.arithmetic import percentage_error
from shelfcast.functions.columns import explode_structs, record
from shelfcast.models.features import with_lag_features
from shelfcast.operators.reshape import unpivot_categories

# Lag features used directly as forecasts.
BASELINE_METHODS = ("prev_month", "prev_year", "moving_avg_3m")


def baseline_backtest(sales: DataFrame) -> DataFrame:
    """Compute the MAPE and WAPE of each naive forecast by year and category.

    All methods are scored on the same rows: those with positive sales and a year of prior rows.
    """
    forecast_templates = {method: f"{method}_{{}}" for method in BASELINE_METHODS}
    eval_rows = unpivot_categories(
        with_lag_features(sales), ["month"], sales=SALES_TEMPLATE, **forecast_templates
    ).where(F.isnotnull("prev_year") & (F.col("sales") > 0))
    scores = (
        record(
            method=F.lit(method),
            scored=F.count("*"),
            mape=F.avg(percentage_error("sales", method)),
            wape=100 * F.sum(F.abs(F.col("sales") - F.col(method))) / F.sum("sales"),
        )
        for method in BASELINE_METHODS
    )
    return (
        eval_rows.groupBy(F.year("month").alias("year"), "category")
        .agg(explode_structs(scores))
        .withColumn("meets_target", F.col("mape") < MAPE_TARGET)
    )
