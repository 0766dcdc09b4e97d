"""Weather impact: sales by climate, season and weather anomaly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import SALES_TEMPLATE, SALES_COLUMNS, SALES_KEY
from shelfcast.functions.arithmetic import positive, ratio_of_sums
from shelfcast.functions.categories import per_category
from shelfcast.functions.columns import alias_columns
from shelfcast.functions.dates import season
from shelfcast.models.marts import CLIMATE_BANDS, CLIMATE_LEVELS
from shelfcast.models.metrics import SEASONAL_INDEX
from shelfcast.models.staging import valid_sales
from shelfcast.models.weather import get_latest_readings
from shelfcast.operators.lookups import join_climate
from shelfcast.operators.quantiles import approximate_quantiles, exact_quantiles
from shelfcast.operators.reshape import unpivot_categories
from shelfcast.operators.sampling import stratified_sample
from shelfcast.operators.series import SALES_SERIES

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BOX_PLOT_QUANTILES = {"min_sales": 0.0, **QUARTILES, "max_sales": 1.0}
QUARTILE_RANK_ERROR = 0.002
POINTS_PER_BAND = 200


def get_state_climate(weather: DataFrame, state: str) -> DataFrame:
    """Return one state's temperature and precipitation, ordered by month."""
    state_weather = weather.where(F.col("state") == state)
    return state_weather.select("state", "month", *CLIMATE_LEVELS).orderBy("month")


def build_weather_scatter(retail_metrics: DataFrame, weather: DataFrame) -> DataFrame:
    """Join climate data to mean sales per state, month of the year and category."""
    points = (
        unpivot_categories(
            retail_metrics,
            ["state", "month"],
            sales=SALES_TEMPLATE,
            index=SEASONAL_INDEX,
        )
        .groupBy("state", F.month("month").alias("month_number"), "category")
        .agg(
            F.min("month").alias("month"),
            F.count("*").alias("row_count"),
            F.avg("sales").alias("mean_sales"),
            F.avg("index").alias("mean_seasonal_index"),
        )
    )
    return join_climate(points, weather, CLIMATE_LEVELS, "inner").select(
        "state",
        "month_number",
        "category",
        *CLIMATE_LEVELS,
        "row_count",
        "mean_sales",
        "mean_seasonal_index",
    )


def sample_weather_scatter(
    sales: DataFrame, staged_weather: DataFrame, sample_size: int = POINTS_PER_BAND
) -> DataFrame:
    """Return a deterministic sample of valid sales, stratified by climate bands, with weights."""
    rows = valid_sales(sales).select(*SALES_KEY, *SALES_COLUMNS)
    points = join_climate(
        rows, staged_weather, [*CLIMATE_LEVELS, *CLIMATE_BANDS], "inner"
    )
    return stratified_sample(points, CLIMATE_BANDS, SALES_KEY, sample_size)


def season_box(sales: DataFrame) -> DataFrame:
    """Compute the exact min, max and quartiles of valid sales per season and category."""
    category_sales = unpivot_categories(
        _get_valid_sales_with_season(sales), ["season"], sales=SALES_TEMPLATE
    )
    return exact_quantiles(
        category_sales, ["season", "category"], "sales", BOX_PLOT_QUANTILES
    )


def estimate_seasonal_box_plot(sales: DataFrame) -> DataFrame:
    """Estimate quartiles of valid sales per state, season and category, with exact min and max."""

    def compute_box_stats(value: Column) -> Column:
        quartiles = approximate_quantiles(value, QUARTILES, QUARTILE_RANK_ERROR)
        return F.struct(
            *quartiles,
            *alias_columns({"min_sales": F.min(value), "max_sales": F.max(value)}),
        )

    box_stats = (
        _get_valid_sales_with_season(sales)
        .groupBy("state", "season")
        .agg(
            F.count("*").alias("row_count"),
            *alias_columns(per_category("box_{}", compute_box_stats, SALES_TEMPLATE)),
        )
    )
    stat_templates = {name: f"box_{{}}.{name}" for name in BOX_PLOT_QUANTILES}
    return unpivot_categories(
        box_stats, ["state", "season"], row_count="row_count", **stat_templates
    )


def _get_valid_sales_with_season(sales: DataFrame) -> DataFrame:
    return valid_sales(sales).withColumn("season", season("month"))


def compute_weather_anomalies(
    readings: DataFrame, weather: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the temperature anomaly per state and month, joined with sales growth."""
    observed_temps = (
        get_latest_readings(readings, ["temperature"])
        .where(F.isnotnull("temperature"))
        .groupBy("state", "month")
        .agg(F.avg("temperature").alias("observed_temp"))
    )
    return (
        join_climate(observed_temps, weather, ["mean_temp"])
        .withColumn("temp_anomaly", F.col("observed_temp") - F.col("mean_temp"))
        .drop("mean_temp")
        .join(compute_like_for_like_growth(sales), ["state", "month"], "left")
    )


def compute_like_for_like_growth(sales: DataFrame) -> DataFrame:
    """Compute year-over-year growth per state and month for retailers with sales in both years."""

    def compute_pooled_growth(current: Column, prior: Column) -> Column:
        return ratio_of_sums(positive(current), positive(prior)) - 1

    return (
        sales.withColumns(
            per_category("prior_{}", SALES_SERIES.year_earlier, SALES_TEMPLATE)
        )
        .groupBy("state", "month")
        .agg(
            *alias_columns(
                per_category(
                    "yoy_growth_{}", compute_pooled_growth, SALES_TEMPLATE, "prior_{}"
                )
            )
        )
    )
