"""Helpers for building small input tables. All rows are synthetic test data."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources.schemas import CLIMATE_MEASURES, SOURCES

LOADED_AT = datetime(2025, 2, 5, 8)
FETCHED_AT = datetime(2025, 3, 1, 8)
FOOD_IN_CA = {"retailer_id": 1, "state": "CA", "category_code": "445"}


def month(offset: int, year: int = 2023) -> date:
    """Return the first day of the month ``offset`` months after January of ``year``."""
    return date(year + offset // 12, offset % 12 + 1, 1)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the named table's schema; missing columns are null."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SOURCES[name].schema)), path
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``folder``; unspecified tables are empty."""
    assert set(rows) <= set(SOURCES)
    for name in SOURCES:
        write_table(folder / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def make_sale(
    month_start: date, food: float, clothing: float = 1.0, **overrides
) -> dict:
    return {
        "retailer_id": 1,
        "month": month_start,
        "state": "CA",
        "category_445_sales": food,
        "category_445_share": 0.5,
        "category_448_sales": clothing,
        "category_448_share": 0.5,
        "national_445_total": 2 * food,
        "national_448_total": 2 * clothing,
        "last_updated": LOADED_AT,
        "loaded_at": LOADED_AT,
        **overrides,
    }


def series(values: list[float | None], year: int = 2023, **overrides) -> list[dict]:
    """Build monthly food sales rows starting in January; a None value skips that month."""
    return [
        make_sale(month(i, year), v, **overrides)
        for i, v in enumerate(values)
        if v is not None
    ]


def make_indicators(month_start: date, **values) -> dict:
    return {
        "month": month_start,
        "last_updated": LOADED_AT,
        "loaded_at": LOADED_AT,
        **values,
    }


def make_climate_stats(state: str, month_number: int, **values) -> dict:
    measures = dict.fromkeys(CLIMATE_MEASURES, 1.0)
    return {
        "state": state,
        "month": f"{month_number:02d}",
        **measures,
        "loaded_at": LOADED_AT,
        **values,
    }


def make_reading(reading_id: int, observed_at: datetime, **overrides) -> dict:
    return {
        "reading_id": reading_id,
        "station_id": 1,
        "state": "CA",
        "observed_at": observed_at,
        "received_at": observed_at,
        **overrides,
    }


def report(report_id: int, month_start: date | None, **overrides) -> dict:
    return {
        "report_id": report_id,
        "month": month_start,
        **FOOD_IN_CA,
        "loaded_at": LOADED_AT,
        **overrides,
    }


def make_forecast(
    forecast_id: int, month_start: date | None, food: float | None, **overrides
) -> dict:
    """Build a food sales forecast row, issued in December 2022 by default."""
    return {
        "forecast_id": forecast_id,
        "retailer_id": 1,
        "month": month_start,
        "state": "CA",
        "model_name": "blend",
        "issued_at": datetime(2022, 12, 15),
        "forecast_445_sales": food,
        **overrides,
    }


def make_lead_time(term_id: int, valid_from: date, lead_days: int | None) -> dict:
    return {
        "term_id": term_id,
        **FOOD_IN_CA,
        "lead_days": lead_days,
        "valid_from": valid_from,
    }


def order(order_id: int, ordered_on: date, value: float | None, **overrides) -> dict:
    row = {
        "order_id": order_id,
        **FOOD_IN_CA,
        "order_value": value,
        "ordered_on": ordered_on,
    }
    return row | overrides


def payload(
    payload_id: int,
    body: dict | str | None,
    fetched_at: datetime = FETCHED_AT,
    **overrides,
):
    text = json.dumps(body) if isinstance(body, dict) else body
    row = {
        "payload_id": payload_id,
        "retailer_id": 1,
        "fetched_at": fetched_at,
        "body": text,
    }
    return row | overrides


def make_sales_body(sales_by_month: dict[str, dict[str, float]]) -> dict:
    """Build a valid sales payload body from food sales keyed by month and state."""
    return {
        "metadata": {"last_updated": "2025-02-28"},
        "sales_data": {
            month_key: {
                "national_total": {"category_445": 1000, "category_448": 500.5},
                "states": {
                    state: {
                        "category_445": {"sales_value": food, "state_share": 0.25},
                        "category_448": {"sales_value": 7, "state_share": 0.75},
                    }
                    for state, food in sales_by_state.items()
                },
            }
            for month_key, sales_by_state in sales_by_month.items()
        },
    }


def make_weather_body(*entries: tuple[str, dict[str, float]]) -> dict:
    """Build a valid weather payload body from (state, temperatures by month) pairs."""

    def make_measures(temperature: float) -> dict:
        other_measures = ("pressure", "humidity", "wind", "precipitation", "clouds")
        means = {
            "temp": {"mean": temperature},
            **{name: {"mean": 2} for name in other_measures},
        }
        return {**means, "sunshine_hours_total": 3.5}

    return {
        "weather_data": [
            {
                "state_name": state,
                "monthly_weather": {m: make_measures(t) for m, t in months.items()},
            }
            for state, months in entries
        ]
    }


def column(rows, name: str, *sort_cols: str) -> list:
    """Collect a DataFrame column as a list, ordered by ``sort_cols`` (month by default)."""
    return [row[name] for row in rows.orderBy(*(sort_cols or ["month"])).collect()]
