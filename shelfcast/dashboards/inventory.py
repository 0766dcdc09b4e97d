"""Inventory datasets: stock recommendations, safety stock, turnover and stockout risk."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import SALES_TEMPLATE, SALES_COLUMNS, SALES_KEY, SERIES_KEY
from shelfcast.functions.arithmetic import excess, fraction_where
from shelfcast.functions.categories import category_column_names, column_for_category
from shelfcast.functions.columns import first_match, alias_columns
from shelfcast.models.marts import (
    ADJUSTED_SAFETY_STOCK,
    MAINTAIN,
    RECOMMENDATION,
    RECOMMENDATIONS,
    stock_plan,
    with_recommendations,
)
from shelfcast.models.metrics import MEAN_DEMAND, SAFETY_STOCK, with_safety_stock
from shelfcast.models.staging import get_latest_reports
from shelfcast.operators.lookups import join_sales
from shelfcast.operators.ordered import get_rows_per_task
from shelfcast.operators.reshape import unpivot_categories, union_all
from shelfcast.operators.series import SALES_SERIES, MonthlySeries

SERVICE_LEVEL_TARGET = 0.95
MIN_STREAK_MONTHS = 2


def build_stock_heatmap(inventory_metrics: DataFrame) -> DataFrame:
    """Count each recommendation per state and category, overall and in the latest month."""
    latest_month = inventory_metrics.agg(F.max("month")).scalar()
    recommendations = unpivot_categories(
        with_recommendations(inventory_metrics),
        ["state", "month"],
        advice=RECOMMENDATION,
    ).withColumn("is_latest", F.col("month") == latest_month)
    conditions = {name.lower(): F.col("advice") == name for name in RECOMMENDATIONS}
    return recommendations.groupBy("state", "category").agg(
        *(
            F.count_if(condition).alias(f"{name}_rows")
            for name, condition in conditions.items()
        ),
        *(
            F.count_if(condition & F.col("is_latest")).alias(f"latest_{name}")
            for name, condition in conditions.items()
        ),
    )


def recommendation_streaks(inventory_metrics: DataFrame) -> DataFrame:
    """Find runs of consecutive months with the same recommendation to increase or decrease stock.

    These streaks indicate sustained shifts in demand.
    """
    recommendations = with_recommendations(inventory_metrics).withColumn(
        "is_last", SALES_SERIES.following("month").isNull()
    )
    return (
        unpivot_categories(
            recommendations,
            [*SALES_KEY, "is_last"],
            sales=SALES_TEMPLATE,
            recommendation=RECOMMENDATION,
        )
        .where(F.col("recommendation") != MAINTAIN)
        .withColumn("streak", SALES_SERIES.run_of_months("category", "recommendation"))
        .groupBy(*SERIES_KEY, "category", "recommendation", "streak")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").alias("months"),
            F.sum("sales").alias("total_sales"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .where(F.col("months") >= MIN_STREAK_MONTHS)
        .select(
            *SERIES_KEY,
            "category",
            "start_month",
            "end_month",
            "recommendation",
            "months",
            "total_sales",
            "ongoing",
        )
    )


def build_safety_stock_panel(
    inventory_metrics: DataFrame, macro_trends: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each series' latest base and adjusted safety stock with its last reported stock."""
    latest_rows = inventory_metrics.withColumn(
        "next_month", SALES_SERIES.following("month")
    ).where(F.isnull("next_month"))
    targets = unpivot_categories(
        stock_plan(latest_rows, macro_trends),
        SERIES_KEY,
        month="month",
        safety_stock=SAFETY_STOCK,
        adjusted_safety_stock=ADJUSTED_SAFETY_STOCK,
    )
    return _with_last_reported_stock(targets, reports)


def recommendation_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Find stock recommendations that change when ``changes`` is upserted into ``sales``.

    Only affected series are processed. They are shuffled once, and their before and after versions
    share the same window. Inserted rows have no prior recommendation and are not reported.
    ``sales_revised`` is false when only an earlier month of the series was inserted or updated.
    """
    affected_sales = sales.join(
        changes.select(*SERIES_KEY), list(SERIES_KEY), "left_semi"
    )
    old, new = F.col("old"), F.col("new")
    sources = (
        df.select(*SALES_KEY, F.struct(*SALES_COLUMNS).alias(name))
        for name, df in {"old": affected_sales, "new": changes}.items()
    )
    max_rows = 2 * sales.count() + changes.count()
    sales_versions = (
        _repartition_by_series(union_all(sources, fill_missing=True), max_rows)
        .groupBy(*SALES_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .select(
            *SALES_KEY,
            F.posexplode(F.array(old, F.coalesce(new, old))).alias("side", "sold"),
        )
        .where(F.isnotnull("sold"))
        .select(*SALES_KEY, "side", "sold.*")
    )
    version_series = MonthlySeries((*SERIES_KEY, "side"))
    value_struct = F.struct(*category_column_names(SALES_TEMPLATE, RECOMMENDATION))
    before, after = (
        F.max(F.when(F.col("side") == side, value_struct)) for side in (0, 1)
    )
    recommendations = with_recommendations(
        with_safety_stock(sales_versions, series=version_series)
    )
    comparisons = unpivot_categories(
        recommendations.groupBy(*SALES_KEY).agg(
            before.alias("old"), after.alias("new")
        ),
        SALES_KEY,
        recommendation_before=f"old.{RECOMMENDATION}",
        recommendation_after=f"new.{RECOMMENDATION}",
        sales_before=f"old.{SALES_TEMPLATE}",
        sales_after=f"new.{SALES_TEMPLATE}",
    )
    changed = comparisons.where(
        F.col("recommendation_before") != F.col("recommendation_after")
    )
    return changed.withColumn(
        "sales_revised", F.col("sales_before") != F.col("sales_after")
    )


def _repartition_by_series(rows: DataFrame, estimated_row_count: int) -> DataFrame:
    """Repartition by series key, adding partitions if the session default makes them too large."""
    num_partitions = ceil(estimated_row_count / get_rows_per_task(rows))
    if num_partitions <= int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return rows.repartition(*SERIES_KEY)
    return rows.repartition(num_partitions, *SERIES_KEY)


def _with_last_reported_stock(targets: DataFrame, reports: DataFrame) -> DataFrame:
    """Add the latest reported stock as of ``month`` for each series and category."""
    stock = (
        get_latest_reports(reports, ["inventory_value"])
        .where(F.isnotnull("inventory_value"))
        .withColumnsRenamed({"category_code": "category", "month": "report_month"})
    )
    stock_month = F.when(F.col("report_month") <= F.col("month"), F.col("report_month"))
    return (
        targets.join(stock, [*SERIES_KEY, "category"], "left")
        .groupBy(*targets.columns)
        .agg(
            F.max(stock_month).alias("stock_month"),
            F.max_by("inventory_value", stock_month).alias("current_stock"),
        )
    )


def backtest_safety_stock(
    inventory_metrics: DataFrame, macro_trends: DataFrame
) -> DataFrame:
    """Measure how often mean demand plus safety stock would cover sales, by state and category."""
    monthly_plan = unpivot_categories(
        stock_plan(inventory_metrics, macro_trends),
        ["state"],
        sales=SALES_TEMPLATE,
        usual=MEAN_DEMAND,
        base=SAFETY_STOCK,
        adjusted=ADJUSTED_SAFETY_STOCK,
    )
    sales = F.col("sales")
    base_stock, adjusted_stock = (
        F.col("usual") + F.col(name) for name in ("base", "adjusted")
    )
    return (
        monthly_plan.where(F.isnotnull("base") & (sales >= 0))
        .groupBy("state", "category")
        .agg(
            F.count("*").alias("row_count"),
            fraction_where(sales <= base_stock).alias("service_level"),
            fraction_where(sales <= adjusted_stock).alias("adjusted_service_level"),
            F.sum(excess(sales, adjusted_stock)).alias("unmet_sales"),
        )
        .withColumn(
            "meets_target", F.col("adjusted_service_level") >= SERVICE_LEVEL_TARGET
        )
    )


def classify_stockout_risk(
    reports: DataFrame, inventory_metrics: DataFrame
) -> DataFrame:
    """Classify the stockout risk of each reported stock level.

    Risk is 'High' below mean demand and 'Medium' below mean demand plus safety stock.
    """
    stock = F.col("inventory_value")
    expected_demand = column_for_category("category_code", MEAN_DEMAND)
    required_stock = expected_demand + column_for_category(
        "category_code", SAFETY_STOCK
    )
    risk_conditions = {
        "Unknown": stock.isNull() | required_stock.isNull(),
        "High": stock < expected_demand,
        "Medium": stock < required_stock,
    }
    risk_columns = {
        "expected_demand": expected_demand,
        "required_stock": required_stock,
        "shortfall": excess(required_stock, stock),
        "risk": first_match(risk_conditions, default="Low"),
    }
    joined = join_sales(
        get_latest_reports(reports, ["inventory_value"]), inventory_metrics, "left"
    )
    return joined.select(
        *SALES_KEY, "category_code", stock, *alias_columns(risk_columns)
    )


def compute_inventory_turnover(reports: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute annualized inventory turnover and days of stock per series, category and year."""
    stock_with_sales = (
        join_sales(get_latest_reports(reports, ["inventory_value"]), sales)
        .withColumn("sales", column_for_category("category_code", SALES_TEMPLATE))
        .where((F.col("inventory_value") >= 0) & (F.col("sales") >= 0))
    )
    annualized_sales = 12 * (F.col("total_sales") / F.col("months"))
    return (
        stock_with_sales.groupBy(
            *SERIES_KEY, "category_code", F.year("month").alias("year")
        )
        .agg(
            F.count("*").alias("months"),
            F.sum("sales").alias("total_sales"),
            F.avg("inventory_value").alias("mean_inventory"),
        )
        .withColumn("turnover", F.try_divide(annualized_sales, "mean_inventory"))
        .withColumn("days_of_stock", F.try_divide(F.lit(365.0), "turnover"))
    )
