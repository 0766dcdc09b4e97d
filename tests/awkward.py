"""Synthetic low-cardinality tables with frequent ties, duplicates and boundary values."""

from datetime import date, datetime, timedelta
from random import Random

from shelfcast.domain import INDICATORS
from shelfcast.sources.schemas import READING_MEASURES
from tests.tables import (
    FETCHED_AT,
    LOADED_AT,
    make_climate_stats,
    make_indicators,
    month,
    payload,
    make_reading,
    make_sale,
    make_sales_body,
    series,
    make_weather_body,
)

STATES = ["CA", "CA", "CA", "TX", "tx", "06", "É", ""]
MONTHS = [month(offset, 2021) for offset in range(48)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate randomly ordered rows for every input table, keyed by table name."""
    rng = Random(seed)
    keyed_tables = {
        "retail_sales": _sales(rng),
        "macro_indicators": _random_indicators(rng),
        "weather_stats": _random_climate_stats(rng),
    }
    logs = {
        "sales_payloads": [_random_sales_payload(rng, n) for n in range(40)],
        "macro_payloads": [_random_macro_payload(rng, n) for n in range(40)],
        "weather_payloads": [_random_weather_payload(rng, n) for n in range(40)],
        "weather_readings": [_random_reading(rng, n) for n in range(500)],
        "business_performance": [_random_report(rng, n) for n in range(1500)],
        "forecast_log": [_random_forecast(rng, n) for n in range(1200)],
        "lead_times": [_random_lead_time(rng, n) for n in range(150)],
        "purchase_orders": [_order(rng, n) for n in range(300)],
    }
    duplicated = {name: rows + rows[::5] + rows[:1] * 20 for name, rows in logs.items()}
    return {
        name: rng.sample(rows, len(rows))
        for name, rows in (keyed_tables | duplicated).items()
    }


def _sales(rng: Random) -> list[dict]:
    def sample_amount() -> float:
        noisy = round(rng.uniform(80, 120), 2)
        return rng.choices([noisy, 100.0, 0.0, -50.0, 10 * noisy], [80, 15, 1, 1, 3])[0]

    rows = [
        make_sale(
            month_start,
            sample_amount(),
            sample_amount(),
            retailer_id=retailer,
            state=state,
            category_448_share=rng.choices([0.5, 1.0, 1.5, -0.1], [30, 1, 1, 1])[0],
            loaded_at=rng.choice([LOADED_AT, None, datetime(2025, 6, 1)]),
        )
        for retailer in range(1, 5)
        for state in sorted(set(STATES))
        for month_start in MONTHS
        if rng.random() > 0.02
    ]
    constant_series = series([0.1] * 48, 2021, clothing=0.0, retailer_id=5)
    single_month = [
        make_sale(MONTHS[30], 100.0, retailer_id=retailer) for retailer in range(6, 20)
    ]
    unmatched_series = series([5.0, 6.0], 2026, retailer_id=20)
    return rows + constant_series + single_month + unmatched_series


def _random_indicators(rng: Random) -> list[dict]:
    boundary_values = [None, -1.0, 0.0, 2.0, 3.0, 5.0, 10.0, 10.5, 100.0, 101.0]
    return [
        make_indicators(
            month_start, **{name: rng.choice(boundary_values) for name in INDICATORS}
        )
        for month_start in MONTHS[3:]
        if rng.random() > 0.05
    ]


def _random_climate_stats(rng: Random) -> list[dict]:
    return [
        make_climate_stats(
            state,
            month_of_year,
            mean_temp=rng.choice([-0.5, 0.0, 10.0, 15.0, 20.0, 25.0, 30.0, 290.0]),
            mean_precipitation=rng.choice([-1.0, 0.0, 50.0, 100.0]),
        )
        for state in ("CA", "TX", "É", "")
        for month_of_year in range(1, 13)
        if rng.random() > 0.1
    ]


def _random_fetch_time(rng: Random) -> datetime:
    return FETCHED_AT + timedelta(days=rng.randrange(4))


def _maybe_corrupt(rng: Random, body: dict) -> dict | str | None:
    return rng.choices([body, None, "", '{"cut": ', {}], [16, 1, 1, 1, 1])[0]


def _random_sales_payload(rng: Random, payload_id: int) -> dict:
    months = rng.sample(["2018-12", "2023-05-01", "2024-12", "2025-01"], 2)
    amounts = [100.0, 100.0, 250, -3.5]
    body = make_sales_body(
        {
            m: {state: rng.choice(amounts) for state in rng.sample(STATES, 3)}
            for m in months
        }
    )
    retailer = rng.choice([1, 1, 1, 99])
    return payload(
        payload_id,
        _maybe_corrupt(rng, body),
        _random_fetch_time(rng),
        retailer_id=retailer,
    )


def _random_macro_payload(rng: Random, payload_id: int) -> dict:
    variants = [
        {"value": 99},
        {"value": 101.5},
        {"value": None},
        {"unit": "index"},
        4.5,
        None,
    ]
    months = rng.sample(["2021-01", "2024-11-01", "2024-12", "2025-01"], 2)
    body = {
        key: {"consumer_confidence": rng.choice(variants), "other": {}}
        for key in months
    }
    fetched_at = datetime(2023, rng.randrange(3, 9), 1)
    return payload(payload_id, _maybe_corrupt(rng, body), fetched_at)


def _random_weather_payload(rng: Random, payload_id: int) -> dict:
    entries = [
        (rng.choice(STATES), {rng.choice(["3", "03", "12"]): rng.choice([5, 31.5])})
        for _ in range(3)
    ]
    return payload(
        payload_id,
        _maybe_corrupt(rng, make_weather_body(*entries)),
        _random_fetch_time(rng),
    )


def _random_reading(rng: Random, reading_id: int) -> dict:
    # Timestamps include 02:30 on the days when North American DST transitions skip that hour.
    start = datetime(rng.choice([2023, 2024]), 2, 20, 2, 30)
    observed_at = start + timedelta(hours=12 * rng.randrange(60))
    lag = timedelta(
        hours=rng.choice([-1, 0, 1, 12, 24]), microseconds=rng.choice([0, 1])
    )
    return make_reading(
        reading_id,
        observed_at,
        station_id=rng.choice([1, 1, 2, 3]),
        state=rng.choice([*STATES, None]),
        received_at=observed_at + lag,
        **{
            name: rng.choice([None, -9999.0, 0.0, 12.5, 45.0])
            for name in READING_MEASURES
        },
    )


def _random_report(rng: Random, report_id: int) -> dict:
    measures = (
        "inventory_value storage_cost insurance_cost obsolescence_cost total_carrying_cost "
        "total_demand lost_sales_value labor_hours_planned labor_hours_actual"
    )
    timestamps = [None, LOADED_AT, LOADED_AT + timedelta(minutes=90)]
    return {
        "report_id": report_id,
        "retailer_id": rng.choice([1, 1, 2, 5, 77]),
        "month": rng.choice([None, *MONTHS[22:42]]),
        "state": rng.choice([*STATES, None]),
        "category_code": rng.choice(["445", "445", "448", "448", "445 ", None]),
        "stockout_events": rng.choice([None, 0, 0, 2]),
        "decision_request_time": rng.choice(timestamps),
        "decision_made_time": rng.choice(timestamps),
        "loaded_at": rng.choice(timestamps[1:]),
        **{
            name: rng.choice([None, -20.0, 0.0, 20.0, 110.0, 900.0])
            for name in measures.split()
        },
    }


def _random_forecast(rng: Random, forecast_id: int) -> dict:
    return {
        "forecast_id": forecast_id,
        "retailer_id": rng.choice([1, 1, 2, 5, 77]),
        "month": rng.choice([None, *MONTHS[27:32]]),
        "state": rng.choice([*STATES, None]),
        "model_name": rng.choice(
            [None, " ", "blend", " Blend ", "Révision", "\tblend"]
        ),
        "issued_at": datetime(2023, rng.randrange(2, 7), rng.choice([1, 15])),
        "forecast_445_sales": rng.choice([None, -10.0, 100.0, 120.0]),
        "forecast_448_sales": rng.choice([None, 0.0, 100.0]),
    }


def _random_supply_key(rng: Random) -> dict:
    return {
        "retailer_id": rng.choice([1, 1, 2, 77]),
        "state": rng.choice([*STATES, None]),
        "category_code": rng.choice(["445", "445", "448", "448", "445 ", None]),
    }


def _random_lead_time(rng: Random, term_id: int) -> dict:
    start = rng.choice([*MONTHS[5::9], date(2025, 1, 1)]) + timedelta(
        rng.choice([-1, 0, 1])
    )
    lead_days = rng.choice([None, -1, 0, 7, 29, 30, 95])
    return {
        "term_id": term_id,
        "lead_days": lead_days,
        "valid_from": start,
        **_random_supply_key(rng),
    }


def _order(rng: Random, order_id: int) -> dict:
    dates = [date(2024, 1, 5), date(2024, 10, 3), date(2024, 12, 31), date(2025, 1, 1)]
    return {
        "order_id": order_id,
        "order_value": rng.choice([None, -5.0, 0.0, 20.0, 70.0]),
        "ordered_on": rng.choice(dates),
        "received_on": rng.choice([None, None, None, *dates[1:]]),
        "cancelled_on": rng.choice([None, None, None, *dates[2:]]),
        **_random_supply_key(rng),
    }
