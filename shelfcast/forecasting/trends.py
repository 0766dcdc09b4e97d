"""Descriptive sales regressions: trend per series and macroeconomic sensitivity per state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import SALES_TEMPLATE, SERIES_KEY
from shelfcast.functions.categories import per_category
from shelfcast.functions.dates import month_index
from shelfcast.models.staging import positive_sales
from shelfcast.operators.lookups import join_monthly
from shelfcast.operators.regression import fit_per_group
from shelfcast.operators.reshape import unpivot_categories
from shelfcast.operators.series import ECONOMY_SERIES, SALES_SERIES

MIN_FIT_POINTS = 24

# Maps each coefficient to the indicator whose year-over-year change is its regressor.
EFFECT_INDICATORS = {
    "confidence_effect": "consumer_confidence",
    "unemployment_effect": "unemployment_rate",
    "inflation_effect": "inflation_rate",
}


def fit_series_trends(sales_df: DataFrame) -> DataFrame:
    """Fit a log-linear trend per series and category with at least 24 months of positive sales."""
    fits_df = (
        positive_sales(sales_df)
        .withColumns({"time": month_index("month"), "log": F.log("sales")})
        .groupBy(*SERIES_KEY, "category")
        .agg(
            F.count("*").alias("points"),
            (F.min("sales") < F.max("sales")).alias("varies"),
            F.try_divide(F.covar_pop("time", "log"), F.var_pop("time")).alias(
                "fitted_slope"
            ),
            F.try_divide(F.var_pop("time"), F.var_pop("log")).alias("variance_ratio"),
            F.avg("log").alias("mean_log"),
            (F.max("time") - F.avg("time")).alias("months_past_middle"),
        )
    )
    slope = F.when(F.col("varies"), F.col("fitted_slope")).otherwise(0.0)
    return fits_df.where(F.col("points") >= MIN_FIT_POINTS).select(
        *SERIES_KEY,
        "category",
        "points",
        slope.alias("slope"),
        F.expm1(12 * slope).alias("annual_growth"),
        F.exp(F.col("mean_log") + slope * F.col("months_past_middle")).alias(
            "trend_sales"
        ),
        F.when(F.col("varies"), slope * slope * F.col("variance_ratio")).alias(
            "r_squared"
        ),
    )


def fit_macro_sensitivity(sales_df: DataFrame, staged_macro_df: DataFrame) -> DataFrame:
    """Regress year-over-year log sales growth on indicator changes, per state and category.

    Year-over-year differencing removes each series' scale and seasonality.
    """
    macro_changes_df = staged_macro_df.withColumns(
        {
            effect: F.col(indicator) - ECONOMY_SERIES.year_earlier(indicator)
            for effect, indicator in EFFECT_INDICATORS.items()
        }
    ).dropna(subset=list(EFFECT_INDICATORS))
    lagged_df = sales_df.withColumns(
        per_category("prior_{}", SALES_SERIES.year_earlier, SALES_TEMPLATE)
    )
    joined_df = join_monthly(lagged_df, macro_changes_df, EFFECT_INDICATORS, "inner")
    observations_df = (
        unpivot_categories(
            joined_df,
            ["state", *EFFECT_INDICATORS],
            sales=SALES_TEMPLATE,
            prior="prior_{}",
        )
        .where((F.col("sales") > 0) & (F.col("prior") > 0))
        .withColumn("log_growth", F.log(F.col("sales") / F.col("prior")))
    )
    fits_df = fit_per_group(
        observations_df, ["state", "category"], "log_growth", list(EFFECT_INDICATORS)
    )
    return fits_df.where(F.col("observations") >= MIN_FIT_POINTS)
