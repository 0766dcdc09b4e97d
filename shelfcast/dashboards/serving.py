"""Run dashboard and ad hoc SQL queries against the tables stored by the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.accuracy import technical_metrics
from shelfcast.models.catalog import MARTS, Catalog
from shelfcast.operators.reshape import union_all
from shelfcast.sources.schemas import SOURCES
from shelfcast.sources.stored import StoredTable

HISTORY_TABLES = (
    "retail_mart_history",
    "retail_mart_changes",
    "sales_history",
    "macro_history",
    "weather_history",
)

# The accuracy dashboard aggregates over all retailers, represented by the sentinel retailer_id 0.
DASHBOARD_STATEMENTS = {
    "forecast_mape": """
        SELECT 0L AS retailer_id, month, state, avg(ape_445) AS mape_445, avg(ape_448) AS mape_448
        FROM technical_metrics
        GROUP BY month, state""",
    "inventory_extract": """
        SELECT retailer_id, month, state, stock_recommendation_445, stock_recommendation_448,
            adjusted_safety_stock_445, adjusted_safety_stock_448
        FROM inventory_mart""",
    "economic_impact": """
        SELECT retailer_id, month, state, category_445_sales, category_448_sales,
            consumer_confidence, unemployment_rate, inflation_rate
        FROM retail_mart
        WHERE month IN (SELECT month FROM staged_macro)""",
}


def build_serving_catalog(
    spark: SparkSession, stored_dir: str, data_dir: str | None = None
) -> Catalog:
    """Build a catalog of the sources, models, history tables and ``technical_metrics``.

    Tables in ``stored_dir`` are read as is and never rebuilt. Other sources are read from
    ``data_dir``, which defaults to ``stored_dir``. Filtering a stored mart by month prunes its
    year partitions.
    """
    stored_tables = {}
    for name in (*SOURCES, *MARTS, *HISTORY_TABLES):
        table = StoredTable(spark, f"{stored_dir}/{name}")
        if table.exists():
            stored_tables[name] = table.read_years() if name in MARTS else table.read()
    tables = Catalog(spark, data_dir or stored_dir, stored_tables)
    if "forecast_log" not in tables or "retail_sales" not in tables:
        return tables
    accuracy = technical_metrics(tables["forecast_log"], tables["retail_sales"])
    return tables.replacing({"technical_metrics": accuracy})


def execute_sql(
    spark: SparkSession, stored_dir: str, statement: str, data_dir: str | None = None
) -> DataFrame:
    """Execute a Spark SQL statement against the tables from ``build_serving_catalog``."""
    return build_serving_catalog(spark, stored_dir, data_dir).sql(statement)


def union_dashboard_results(tables: Catalog) -> DataFrame:
    """Union the results of all dashboard statements, filling missing columns with nulls."""
    results = (
        tables.sql(statement).select(F.lit(name).alias("dashboard"), "*")
        for name, statement in DASHBOARD_STATEMENTS.items()
    )
    return union_all(results, fill_missing=True)
