"""Test the replenishment policy against hand-computed values and a reference simulation."""

from datetime import date
from itertools import groupby
from statistics import fmean, stdev

import pandas as pd
import pytest

from shelfcast.dashboards import queries
from tests.compare import assert_rows, assert_same_rows, run_sql
from tests.tables import make_lead_time, make_indicators, month, order, report, series

APRIL = month(3)
FOOD_FILTER = "category_code = '445'"


def test_order_value_is_target_minus_stock_and_open_orders(spark, tables):
    orders = [
        *[order(1, date(2023, 3, 20), 4.0)] * 2,
        order(2, date(2023, 3, 31), 1.0, received_on=APRIL),
        order(3, date(2023, 3, 1), 100.0, received_on=date(2023, 3, 31)),
        order(4, date(2023, 3, 1), 100.0, cancelled_on=date(2023, 3, 2)),
        order(5, date(2022, 12, 1), 100.0),
        order(6, APRIL, 100.0),
        order(7, date(2023, 3, 1), -100.0),
    ]
    terms = [
        (APRIL, 90),
        (APRIL, 15),
        (APRIL, 0),
        (date(2023, 4, 2), 60),
        (month(0), 45),
    ]
    data_dir = tables(
        retail_sales=series([None] * 11 + [10.0, 20.0, -5.0, 30.0, 999.0], 2022),
        macro_indicators=[
            make_indicators(month(n), consumer_confidence=90.0 - n)
            for n in range(-1, 3)
        ],
        business_performance=[
            report(1, month(1), inventory_value=6.0),
            report(2, month(2), inventory_value=-1.0),
        ],
        lead_times=[
            make_lead_time(term_id, *term) for term_id, term in enumerate(terms)
        ],
        purchase_orders=orders,
    )
    assert_rows(
        queries.replenishment_plan(spark, data_dir, APRIL).where(FOOD_FILTER),
        "month demand safety_stock lead_days stock open_orders order_value status",
        [(APRIL, 20, 17.64, 15, 6, 5, 30 + 17.64 - 11, "ordered")],
    )


def test_status_gives_reason_when_no_order_is_placed(spark, tables):
    sales = {"CA": [1.0, 2.0], "NY": [1.0, 2.0], "TX": [None, 1.0], "WA": [1.0]}
    stock = {"CA": (2, 50.0), "NY": (0, 0.0), "TX": (2, 0.0), "WA": (2, 0.0)}
    rows = [row for state in sales for row in series(sales[state], state=state)]
    data_dir = tables(
        retail_sales=rows + series([5.0, 6.0], 2022, state="WA"),
        business_performance=[
            report(n, month(month_offset), state=state, inventory_value=value)
            for n, (state, (month_offset, value)) in enumerate(stock.items())
        ],
    )
    assert_rows(
        queries.replenishment_plan(spark, data_dir, APRIL).where(FOOD_FILTER),
        "state month order_value status",
        [
            ("CA", APRIL, 0, "covered"),
            ("NY", APRIL, None, "no usable report"),
            ("TX", APRIL, None, "short history"),
            ("WA", APRIL, None, "ended"),
        ],
    )


def test_demand_spike_within_lead_time_causes_stockout(spark, tables):
    data_dir = tables(retail_sales=series([None] * 9 + [10.0, 10.0, 40.0, 5.0], 2022))
    assert_rows(
        queries.replenishment_backtest(spark, data_dir).where(FOOD_FILTER),
        "year months sales served ordered mean_stock fill_rate",
        [(2022, 1, 40, 20, 0, 0, 0.5), (2023, 1, 5, 0, 40 + 1.96 * 300**0.5, 0, 0)],
    )


def replay(
    sales: list[tuple[date, float]], lead_times: pd.DataFrame, trends: dict
) -> list[tuple]:
    stock, open_orders, periods = None, [], []
    for i, (month_start, demand) in list(enumerate(sales))[2:]:
        month_index, history = month_start.year * 12 + month_start.month, [
            value for _, value in sales[:i][-12:]
        ]
        lead_days = [30, *lead_times.lead_days[lead_times.valid_from <= month_start]][
            -1
        ]
        sentiment_factor = {"Improving": 1.1, "Declining": 0.9}.get(
            trends.get(month_index - 1), 1
        )
        target = (
            fmean(history) * (1 + lead_days / 30)
            + 1.96 * stdev(history) * sentiment_factor
        )
        stock = target if stock is None else stock
        ordered = max(target - stock - sum(value for _, value in open_orders), 0)
        open_orders.append((month_index + lead_days // 30, ordered))
        stock += sum(value for due, value in open_orders if due <= month_index)
        open_orders = [(due, value) for due, value in open_orders if due > month_index]
        served = min(stock, demand)
        stock -= served
        periods.append((month_start.year, demand, served, ordered, stock))
    yearly_rows = []
    for year, rows in groupby(periods, key=lambda period: period[0]):
        _, demand, served, ordered, stock_levels = zip(*rows, strict=True)
        totals = sum(demand), sum(served), sum(ordered), fmean(stock_levels)
        yearly_rows.append(
            (
                year,
                len(demand),
                *totals,
                sum(served) / sum(demand) if any(demand) else None,
            )
        )
    return yearly_rows


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_backtest_matches_reference_simulation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    trends = {
        row["month"].year * 12 + row["month"].month: row["consumer_sentiment_trend"]
        for row in run_sql("macro_trends", data_dir).to_pylist()
    }
    lead_times = pd.read_parquet(f"{data_dir}/lead_times.parquet").query(
        "lead_days > 0"
    )
    lead_times = lead_times.sort_values(["valid_from", "term_id"])
    lead_times_by_key = dict(
        list(lead_times.groupby(["retailer_id", "state", "category_code"]))
    )
    sales = (
        run_sql("category_sales", data_dir)
        .to_pandas()
        .query("valid")
        .sort_values("month")
    )
    expected = [
        (*key, *yearly_row)
        for key, group in sales.groupby(["retailer_id", "state", "category"])
        for yearly_row in replay(
            list(zip(group.month, group.sales)),
            lead_times_by_key.get(key, lead_times[:0]),
            trends,
        )
    ]
    actual_df = queries.replenishment_backtest(spark, data_dir)
    assert_same_rows(
        actual_df, pd.DataFrame(expected, columns=actual_df.columns), tolerance=1e-6
    )
