"""Queries that build the dashboard datasets from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.dashboards import (
    accuracy,
    business,
    economy,
    inventory,
    replenishment,
    summary,
    weather,
)
from shelfcast.domain import NEXT_MONTH, SALES_KEY
from shelfcast.functions.categories import category_column_names
from shelfcast.ingest.load import get_pending_changes
from shelfcast.ingest.sales import SALES_FEED
from shelfcast.models.catalog import Catalog
from shelfcast.models.marts import ADJUSTED_SAFETY_STOCK, RECOMMENDATION, stock_plan
from shelfcast.models.queries import technical_metrics


def forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute percentage error (MAPE) of logged forecasts by month and state."""
    return accuracy.compute_mape_by(
        technical_metrics(spark, data_dir), ["month", "state"]
    )


def mape_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the overall MAPE for food and clothing with the target."""
    return accuracy.mape_by_category(technical_metrics(spark, data_dir))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast accuracy and bias by model and horizon in months."""
    return accuracy.compute_error_by_horizon(technical_metrics(spark, data_dir))


def approx_forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile forecast errors by month."""
    return accuracy.compute_error_quantiles(technical_metrics(spark, data_dir))


def forecast_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate logged model for each series and category."""
    return accuracy.select_champion_models(technical_metrics(spark, data_dir))


def forecast_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's MAPE improvement over a seasonal naive baseline."""
    sales = Catalog(spark, data_dir)["retail_sales"]
    return accuracy.compute_forecast_value_added(
        technical_metrics(spark, data_dir), sales
    )


def forecast_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retailer's latest forecasts issued before the target month with actual sales."""
    tables = Catalog(spark, data_dir)
    return accuracy.compare_forecasts_to_actuals(
        tables["forecast_log"], tables["retail_sales"]
    )


def inventory_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock recommendations and adjusted safety stock for each series and month."""
    tables = Catalog(spark, data_dir)
    return stock_plan(tables["inventory_metrics"], tables["macro_trends"]).select(
        *SALES_KEY,
        *category_column_names(RECOMMENDATION),
        *category_column_names(ADJUSTED_SAFETY_STOCK)
    )


def stock_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock recommendations by state and category, overall and in the latest month."""
    return inventory.build_stock_heatmap(Catalog(spark, data_dir)["inventory_metrics"])


def recommendation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive months with the same recommendation to increase or decrease stock."""
    return inventory.recommendation_streaks(
        Catalog(spark, data_dir)["inventory_metrics"]
    )


def safety_stock_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' current stock with its base and adjusted safety stock."""
    tables = Catalog(spark, data_dir)
    return inventory.build_safety_stock_panel(
        tables["inventory_metrics"],
        tables["macro_trends"],
        tables["business_performance"],
    )


def replenishment_plan(
    spark: SparkSession, data_dir: str, month: date = NEXT_MONTH
) -> DataFrame:
    """Plan each series' order for the first day of the month, with a reason if there is none."""
    return replenishment.plan_orders(Catalog(spark, data_dir), month)


def replenishment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate yearly fulfilled sales and stock on hand under the replenishment policy."""
    return replenishment.simulate_orders(Catalog(spark, data_dir))


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock recommendations that would change after loading the sales payloads."""
    tables = Catalog(spark, data_dir)
    changes = get_pending_changes(SALES_FEED, tables)
    return inventory.recommendation_changes(tables["retail_sales"], changes)


def safety_stock_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the service levels of base and adjusted safety stock."""
    tables = Catalog(spark, data_dir)
    return inventory.backtest_safety_stock(
        tables["inventory_metrics"], tables["macro_trends"]
    )


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the stockout risk of each reported stock level."""
    tables = Catalog(spark, data_dir)
    return inventory.classify_stockout_risk(
        tables["business_performance"], tables["inventory_metrics"]
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized inventory turnover and days of stock per series and category."""
    tables = Catalog(spark, data_dir)
    return inventory.compute_inventory_turnover(
        tables["business_performance"], tables["retail_sales"]
    )


def economic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid sales to the economic indicators for the same month."""
    tables = Catalog(spark, data_dir)
    return economy.economic_impact(tables["retail_sales"], tables["staged_macro"])


def sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer's sales index with consumer confidence and unemployment."""
    tables = Catalog(spark, data_dir)
    return economy.compute_sales_index(tables["retail_sales"], tables["staged_macro"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between sales, consumer confidence, unemployment and inflation."""
    tables = Catalog(spark, data_dir)
    return economy.correlation_matrix(tables["retail_sales"], tables["staged_macro"])


def macro_regime_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales growth for each consumer sentiment regime."""
    tables = Catalog(spark, data_dir)
    return economy.compute_sentiment_regimes(
        tables["macro_trends"], tables["retail_metrics"]
    )


def weather_lookup(spark: SparkSession, data_dir: str, state: str = "CA") -> DataFrame:
    """Return a state's temperature and precipitation throughout the year."""
    return weather.get_state_climate(Catalog(spark, data_dir)["weather_stats"], state)


def weather_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales with temperature and precipitation per state and calendar month."""
    tables = Catalog(spark, data_dir)
    return weather.build_weather_scatter(
        tables["retail_metrics"], tables["weather_stats"]
    )


def weather_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sales sample stratified by climate band and small enough to plot."""
    tables = Catalog(spark, data_dir)
    return weather.sample_weather_scatter(
        tables["retail_sales"], tables["staged_weather"]
    )


def weather_anomaly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly temperature anomalies with like-for-like sales growth."""
    tables = Catalog(spark, data_dir)
    return weather.compute_weather_anomalies(
        tables["weather_readings"], tables["weather_stats"], tables["retail_sales"]
    )


def season_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for sales by season and category."""
    return weather.season_box(Catalog(spark, data_dir)["retail_sales"])


def approx_season_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales quartiles by state, season and category."""
    return weather.estimate_seasonal_box_plot(Catalog(spark, data_dir)["retail_sales"])


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute carrying cost, stockout, lost sales, labor efficiency and decision time KPIs."""
    return business.compute_business_kpis(
        Catalog(spark, data_dir)["business_performance"]
    )


def business_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each retailer's year-over-year cost, stockout and labor reductions with targets."""
    return business.evaluate_business_targets(
        Catalog(spark, data_dir)["business_performance"]
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, data quality and stock signals by year and state, with subtotals."""
    return summary.build_executive_summary(Catalog(spark, data_dir)["retail_sales"])


def approx_retailer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate retailer and series counts by year and state, with subtotals."""
    return summary.estimate_coverage(Catalog(spark, data_dir)["retail_sales"])
