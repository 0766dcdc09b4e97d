"""Order-up-to replenishment policy: monthly order planning and historical simulation.

On the first day of a month, each series orders enough to raise its stock plus open orders to

    target = demand * (1 + lead_days / 30) + safety_stock

Demand is the mean of its last twelve valid sales rows. Safety stock is computed from the same rows
and adjusted for the previous month's consumer sentiment. Lead time comes from the latest agreement.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import (
    RECENT_MONTHS,
    SALES_TEMPLATE,
    SALES_COLUMNS,
    SALES_KEY,
    SERIES_KEY,
)
from shelfcast.functions.arithmetic import excess
from shelfcast.functions.arrays import array_sum, let
from shelfcast.functions.columns import first_match, record
from shelfcast.functions.dates import month_index
from shelfcast.models.catalog import Catalog
from shelfcast.models.marts import ADJUSTED_SAFETY_STOCK, with_adjusted_safety_stock
from shelfcast.models.metrics import MEAN_DEMAND, with_safety_stock
from shelfcast.models.staging import get_latest_reports, valid_sales
from shelfcast.operators.merge import get_latest_records
from shelfcast.operators.reshape import unpivot_categories

STOCK_KEY = [*SERIES_KEY, "category_code"]
DAYS_PER_MONTH = 30
# Fallback for series that don't yet have an agreement with a positive lead time.
DEFAULT_LEAD_DAYS = 30
# Orders overdue by more than this many days no longer count as open.
ORDER_EXPIRY_DAYS = 60

_SIMULATION_STATE_SCHEMA = """struct<
    stock: double,
    orders: array<struct<due: bigint, value: double>>,
    done: array<
        struct<month: date, sales: double, served: double, ordered: double, stock: double>>>"""


def plan_orders(tables: Catalog, month: date) -> DataFrame:
    """Compute the order per series and category on the month's first day, using only prior data.

    ``status`` is 'ordered', or 'covered' if there is no shortfall. Any other status explains why
    ``order_value`` is null: 'ended' (no sales row in the last two months), 'short history' (fewer
    than two valid rows) or 'no usable report' (no non-negative stock report in the last two
    months).
    """
    prior_sales = tables["retail_sales"].where(F.col("month") < month)
    is_recent = F.col("month") >= F.add_months(F.lit(month), -RECENT_MONTHS)
    series = prior_sales.groupBy(*SERIES_KEY).agg(
        F.bool_or(is_recent).alias("is_active")
    )
    rows = valid_sales(prior_sales).unionByName(
        series.withColumn("month", F.lit(month)), True
    )
    targets = _with_stock_targets(rows, tables, "is_active").where(
        F.col("month") == month
    )

    reports = get_latest_reports(tables["business_performance"], ["inventory_value"])
    valid_reports = reports.where(
        is_recent & (F.col("month") < month) & (F.col("inventory_value") >= 0)
    )
    stock = get_latest_records(
        valid_reports, STOCK_KEY, ["month"], ["month", "inventory_value"]
    )
    stock = stock.withColumnsRenamed(
        {"month": "stock_month", "inventory_value": "stock"}
    )

    max_order_age = F.col("lead_days") + ORDER_EXPIRY_DAYS
    unexpired_orders = F.filter("orders", lambda order: order["age"] <= max_order_age)
    shortfall = excess(F.col("target"), F.col("stock") + F.col("open_orders"))
    status_conditions = {
        "ended": ~F.col("is_active"),
        "short history": F.isnull("target"),
        "no usable report": F.isnull("stock"),
        "ordered": shortfall > 0,
    }
    return (
        targets.join(stock, STOCK_KEY, "left")
        .join(_collect_open_orders(tables["purchase_orders"], month), STOCK_KEY, "left")
        .withColumn(
            "open_orders", F.coalesce(array_sum(unexpired_orders["value"]), F.lit(0.0))
        )
        .select(
            *STOCK_KEY,
            *("month", "demand", "safety_stock", "lead_days", "target"),
            *("stock_month", "stock", "open_orders"),
            F.when(F.col("is_active"), shortfall).alias("order_value"),
            first_match(status_conditions, default="covered").alias("status"),
        )
    )


def simulate_orders(tables: Catalog) -> DataFrame:
    """Simulate the policy over each series' valid months, from the third on, and aggregate by year.

    Initial stock equals the first target. Lead times are rounded down to whole months. Unmet demand
    is lost, not backordered. The aggregated array is bounded by the number of calendar months.
    """
    periods = _with_stock_targets(valid_sales(tables["retail_sales"]), tables).dropna(
        subset="target"
    )
    sorted_periods = F.sort_array(
        F.collect_list(F.struct("month", "sales", "target", "lead_days"))
    )
    initial_state = F.struct(F.col("periods")[0]["target"], F.array(), F.array()).cast(
        _SIMULATION_STATE_SCHEMA
    )
    return (
        periods.groupBy(*STOCK_KEY)
        .agg(sorted_periods.alias("periods"))
        .select(
            *STOCK_KEY,
            F.inline(F.aggregate("periods", initial_state, _simulate_period)["done"]),
        )
        .groupBy(*STOCK_KEY, F.year("month").alias("year"))
        .agg(
            F.count("*").alias("months"),
            *(F.sum(name).alias(name) for name in ("sales", "served", "ordered")),
            F.avg("stock").alias("mean_stock"),
        )
        .withColumn("fill_rate", F.try_divide("served", "sales"))
    )


def _with_stock_targets(
    sales: DataFrame, tables: Catalog, *passthrough_cols: str
) -> DataFrame:
    """Compute the stock target and its inputs per sales row and category, as of month start."""
    lagged_trends = tables["macro_trends"].withColumn("month", F.add_months("month", 1))
    metrics = with_safety_stock(
        sales.select(*SALES_KEY, *SALES_COLUMNS, *passthrough_cols)
    )
    rows = unpivot_categories(
        with_adjusted_safety_stock(metrics, lagged_trends),
        [*SALES_KEY, *passthrough_cols],
        sales=SALES_TEMPLATE,
        demand=MEAN_DEMAND,
        safety_stock=ADJUSTED_SAFETY_STOCK,
    )
    effective_term = F.array_max(
        F.filter("terms", lambda term: term["since"] <= F.col("month"))
    )
    months_covered = 1 + F.col("lead_days") / DAYS_PER_MONTH
    return (
        rows.withColumnRenamed("category", "category_code")
        .join(_collect_lead_time_terms(tables["lead_times"]), STOCK_KEY, "left")
        .withColumn(
            "lead_days",
            F.coalesce(effective_term["lead_days"], F.lit(DEFAULT_LEAD_DAYS)),
        )
        .withColumn("target", F.col("demand") * months_covered + F.col("safety_stock"))
        .drop("terms")
    )


def _collect_lead_time_terms(lead_times: DataFrame) -> DataFrame:
    """Collect lead time ``terms`` per series and category, at most one per effective month.

    The agreement with the latest ``valid_from`` is kept, with ties broken by highest ``term_id``.
    """
    effective_month = F.date_add(F.last_day(F.date_sub("valid_from", 1)), 1)
    valid_terms = lead_times.where(F.col("lead_days") > 0).withColumn(
        "since", effective_month
    )
    terms = get_latest_records(
        valid_terms, [*STOCK_KEY, "since"], ["valid_from", "term_id"], ["lead_days"]
    )
    terms_array = F.collect_list(F.struct("since", "lead_days"))
    return terms.groupBy(*STOCK_KEY).agg(terms_array.alias("terms"))


def _collect_open_orders(orders: DataFrame, as_of: date) -> DataFrame:
    """Collect ``orders`` open at the start of ``as_of`` per series and category, summed by age."""
    is_closed = F.coalesce(F.least("received_on", "cancelled_on") < as_of, F.lit(False))
    return (
        orders.where(
            (F.col("ordered_on") < as_of) & (F.col("order_value") > 0) & ~is_closed
        )
        .distinct()
        .groupBy(*STOCK_KEY, F.datediff(F.lit(as_of), "ordered_on").alias("age"))
        .agg(F.sum("order_value").alias("value"))
        .groupBy(*STOCK_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("age", "value"))).alias("orders"))
    )


def _simulate_period(state: Column, period: Column) -> Column:
    """Advance the simulation by one month: place an order, receive due orders, then fill demand."""
    current_month = month_index(period["month"])
    due_month = current_month + F.floor(period["lead_days"] / DAYS_PER_MONTH)

    def apply_order(order_value: Column) -> Column:
        orders = F.array_append(
            state["orders"], record(due=due_month, value=order_value)
        )
        received_orders = F.filter(orders, lambda order: order["due"] <= current_month)
        open_orders = F.filter(orders, lambda order: order["due"] > current_month)

        def fulfill_demand(stock: Column) -> Column:
            served = F.least(stock, period["sales"])
            sales_fields = {
                "month": period["month"],
                "sales": period["sales"],
                "served": served,
            }
            period_result = record(
                **sales_fields, ordered=order_value, stock=stock - served
            )
            results = F.array_append(state["done"], period_result)
            return record(stock=stock - served, orders=open_orders, done=results)

        return let(state["stock"] + array_sum(received_orders["value"]), fulfill_demand)

    inventory_position = state["stock"] + array_sum(state["orders"]["value"])
    return let(excess(period["target"], inventory_position), apply_order)
