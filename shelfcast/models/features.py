"""Features for demand forecasting: lags, macro indicators, weather, calendar and interactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import CATEGORIES, CLOTHING, FOOD, SALES_TEMPLATE, SALES_KEY
from shelfcast.functions.arithmetic import growth
from shelfcast.functions.categories import category_column_names, per_category
from shelfcast.functions.columns import flag, alias_columns
from shelfcast.functions.dates import SEASONS
from shelfcast.models.metrics import GROWTH, MOVING_AVERAGE_ROWS
from shelfcast.operators.lookups import join_climate, join_monthly
from shelfcast.operators.series import ECONOMY_SERIES, SALES_SERIES

TARGET = "target_{}"
RECENT_MEAN = "moving_avg_3m_{}"
# Maps each lag feature to its offset in rows.
LAGS = {"prev_month_{}": 1, "prev_2month_{}": 2, "prev_year_{}": 12}

HOLIDAY_MONTHS = (11, 12)
# The cyclic month features are defined with pi to five decimals; trained models depend on it.
FEATURE_PI = 3.14159

# Maps each interaction feature to the two features it multiplies.
INTERACTIONS = {
    "holiday_confidence_interaction": ("is_holiday_season", "normalized_confidence"),
    "hot_weather_clothing_growth": ("is_hot", GROWTH.format(CLOTHING)),
    "winter_food_growth": ("is_winter", GROWTH.format(FOOD)),
}


def forecast_features(
    sales: DataFrame, staged_macro: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Build one feature row per sales row, including invalid rows.

    The growth features and their interactions are derived from the row's own sales. Using them to
    predict the same month would leak the target.
    """
    return _build_features(sales, staged_macro, staged_weather).drop("macro_months")


def repeated_forecast_features(
    sales: DataFrame, staged_macro: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Build features, repeating each row with weather data once per indicator month in its year.

    This matches feature tables that fan out climate data across indicator months. It exists for
    downstream models trained with those row weights; prefer ``forecast_features``.
    """
    repeat_count = F.when(F.col("is_hot").isNotNull(), F.col("macro_months")).otherwise(
        1
    )
    return (
        _build_features(sales, staged_macro, staged_weather)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), repeat_count)))
        .drop("macro_months", "copy")
    )


def calendar_features(month_col: str = "month") -> dict[str, Column]:
    """Return expressions for month number, year, season flags and cyclic month encoding."""
    month_number = F.month(month_col)
    angle = 2 * FEATURE_PI * month_number / 12
    return {
        "month_number": month_number,
        "year": F.year(month_col),
        "is_winter": flag(month_number.isin(*SEASONS["Winter"])),
        "is_summer": flag(month_number.isin(*SEASONS["Summer"])),
        "is_holiday_season": flag(month_number.isin(*HOLIDAY_MONTHS)),
        "month_sin": F.sin(angle),
        "month_cos": F.cos(angle),
    }


def weather_features() -> dict[str, Column]:
    """Return temperature and precipitation flags. Exactly 15 degrees is both cold and mild."""
    temperature = F.col("mean_temp")
    precipitation = F.col("mean_precipitation")
    return {
        "is_freezing": flag(temperature < 0),
        "is_cold": flag(temperature.between(0, 15)),
        "is_mild": flag(temperature.between(15, 25)),
        "is_hot": flag(temperature > 25),
        "is_dry": flag(precipitation == 0),
        "is_heavy_rain": flag(precipitation > 50),
    }


def economy_features() -> dict[str, Column]:
    """Return confidence and unemployment z-scores over all months, plus unscaled inflation."""
    return {
        "normalized_confidence": ECONOMY_SERIES.zscore("consumer_confidence"),
        "normalized_unemployment": ECONOMY_SERIES.zscore("unemployment_rate"),
        "inflation_rate": F.col("inflation_rate"),
    }


def with_lag_features(sales: DataFrame) -> DataFrame:
    """Add sales lags of 1, 2 and 12 rows, a trailing mean and monthly growth for each category."""
    lag_exprs = per_category(
        RECENT_MEAN,
        SALES_SERIES.trailing_mean,
        SALES_TEMPLATE,
        rows=MOVING_AVERAGE_ROWS,
    )
    for template, offset in LAGS.items():
        lag_exprs |= per_category(
            template, SALES_SERIES.previous, SALES_TEMPLATE, rows=offset
        )
    return sales.withColumns(lag_exprs).withColumns(
        per_category(GROWTH, growth, SALES_TEMPLATE, "prev_month_{}")
    )


def _build_features(
    sales: DataFrame, staged_macro: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Build all features plus ``macro_months``, the count of indicator months in the row's year."""
    lagged_df = with_lag_features(sales).select(
        *SALES_KEY,
        *alias_columns(
            {
                TARGET.format(category): SALES_TEMPLATE.format(category)
                for category in CATEGORIES
            }
        ),
        *category_column_names(*LAGS, RECENT_MEAN, GROWTH),
    )
    macro_exprs = economy_features()
    enriched_df = join_monthly(
        lagged_df, staged_macro.withColumns(macro_exprs), macro_exprs
    )
    return (
        _with_weather(enriched_df, staged_macro, staged_weather)
        .withColumns(calendar_features())
        .withColumns(
            {name: F.col(a) * F.col(b) for name, (a, b) in INTERACTIONS.items()}
        )
    )


def _with_weather(
    rows: DataFrame, staged_macro: DataFrame, staged_weather: DataFrame
) -> DataFrame:
    """Add the weather flags, leaving them null in years without macro indicators."""
    weather_flags = weather_features()
    month_counts_df = staged_macro.groupBy(F.year("month").alias("macro_year")).agg(
        F.count("*").alias("macro_months")
    )
    has_macro_data = F.col("macro_months").isNotNull()
    return (
        join_climate(rows, staged_weather.withColumns(weather_flags), weather_flags)
        .join(
            F.broadcast(month_counts_df), F.year("month") == F.col("macro_year"), "left"
        )
        .withColumns(
            {name: F.when(has_macro_data, F.col(name)) for name in weather_flags}
        )
        .drop("macro_year")
    )
