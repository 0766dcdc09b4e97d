"""Test payload validation and loading. All payload bodies, valid and malformed, are synthetic."""

import json
from datetime import date, datetime
from random import Random

import pytest

from shelfcast.ingest import queries
from shelfcast.ingest.load import load_feed, get_quarantine_path, get_target_table
from shelfcast.ingest.macro import MACRO_FEED
from shelfcast.ingest.sales import SALES_FEED
from shelfcast.ingest.weather import WEATHER_FEED
from shelfcast.sources.readers import read_source
from shelfcast.sources.stored import StoredTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    FETCHED_AT,
    LOADED_AT,
    column,
    make_indicators,
    payload,
    make_sale,
    make_sales_body,
    make_weather_body,
)

SALES_JSON = json.dumps(make_sales_body({"2024-01": {"CA": 10.5}}))
MACRO_JSON = '{"2024-01": {"inflation_rate": {"value": 2.5}}}'
WEATHER_JSON = json.dumps(make_weather_body(("CA", {"1": 9.5})))
LATER = datetime(2025, 4, 1)


def invalid_json_bodies(body: str) -> list[str | None]:
    """Return bodies that are not a single non-empty JSON object, mostly variants of ``body``."""
    unrelated = [
        None,
        "",
        " \n",
        "null",
        "5",
        '"text"',
        "[]",
        "{}",
        "<html>busy</html>",
    ]
    trailing = [
        body + suffix for suffix in ("x", "}", "]", ",", body, f",{body}", "] x")
    ]
    trailing += [
        body + suffix
        for suffix in ('],"x":[1', '],"complete":true} junk', ',0],"x":[1')
    ]
    trailing.append(f'0,0],"documents":[{body}')
    trailing.append(f'{body},{body}],"documents":[{body}')
    truncated = [body[:end] for end in range(1, len(body), 7)]
    return [*unrelated, *trailing, *truncated, f"[{body}]", body.replace('"', "'")]


def invalid_number_bodies(body: str, number: str) -> list[str]:
    invalid_values = [
        '"1.5"',
        '""',
        '"NaN"',
        '"Infinity"',
        '"null"',
        "NaN",
        "true",
        "[1]",
        "{}",
        "01",
    ]
    return [body.replace(number, value) for value in invalid_values]


def invalid_month_bodies(body: str) -> list[str]:
    keys = ["2024-13", "2024-00", "2024-1", "2024-01-02", "2024-Q1", "2024"]
    padded = [" 2024-01", "2024-01\\n"]
    return [body.replace("2024-01", key) for key in keys + padded]


def with_extra_month(value: str) -> str:
    return SALES_JSON.replace('"2024-01":', f'"2024-02": {value}, "2024-01":')


TOTALS_JSON_FRAGMENT = '"national_total": {"category_445": 1, "category_448": 2}'
CASES = {
    "sales": (
        SALES_FEED,
        [
            SALES_JSON,
            f"\n {SALES_JSON}\n",
            SALES_JSON.replace("2024-01", "2024-01-01"),
            SALES_JSON.replace("10.5", "-1e3"),
            SALES_JSON.replace('"CA"', '"\U0001f3ec\U0001f3ec"'),
            SALES_JSON.replace(
                '"metadata"', '"malformed": "x", "complete": [1], "metadata"'
            ),
            with_extra_month(f'{{{TOTALS_JSON_FRAGMENT}, "states": {{}}}}'),
        ],
        [
            *invalid_json_bodies(SALES_JSON),
            *invalid_number_bodies(SALES_JSON, "10.5"),
            *invalid_number_bodies(SALES_JSON, "500.5"),
            *invalid_month_bodies(SALES_JSON),
            *(
                SALES_JSON.replace("2025-02-28", day)
                for day in ("2025-02-29", "2025-2-28", "2025-02")
            ),
            *(
                SALES_JSON.replace(number, "null")
                for number in ("10.5", "0.75", "1000")
            ),
            *(
                with_extra_month(value)
                for value in ("null", "5", "[]", '{"states": {}}')
            ),
            with_extra_month(f"{{{TOTALS_JSON_FRAGMENT}}}"),
            with_extra_month(f'{{{TOTALS_JSON_FRAGMENT}, "states": []}}'),
            with_extra_month(f'{{{TOTALS_JSON_FRAGMENT}, "states": {{"TX": null}}}}'),
            SALES_JSON.replace('"CA"', '"CA "'),
            SALES_JSON.replace("metadata", "Metadata"),
            json.dumps(make_sales_body({"2024-01": {}})),
        ],
    ),
    "macro": (
        MACRO_FEED,
        [
            MACRO_JSON,
            '{"2024-01-01": {}}',
            MACRO_JSON.replace("2.5", "null"),
            MACRO_JSON.replace("inflation_rate", "unknown").replace("2.5", '"text"'),
            *(
                MACRO_JSON.replace('{"value": 2.5}', x)
                for x in ("4", "null", '"x"', "true")
            ),
            *(MACRO_JSON.replace('{"value": 2.5}', x) for x in ("{}", "[1]")),
            MACRO_JSON.replace('{"value": 2.5}', json.dumps('{"value": "text"}')),
        ],
        [
            *invalid_json_bodies(MACRO_JSON),
            *invalid_number_bodies(MACRO_JSON, "2.5"),
            *invalid_month_bodies(MACRO_JSON),
            *(
                f'{{"2024-01": {{}}, "2024-02": {x}}}'
                for x in ("null", "5", '"n/a"', '""', "[]")
            ),
        ],
    ),
    "weather": (
        WEATHER_FEED,
        [
            WEATHER_JSON,
            *(WEATHER_JSON.replace('"1"', f'"{key}"') for key in ("01", "09", "12")),
            WEATHER_JSON.replace('"CA"', '"06"'),
            json.dumps(make_weather_body(("TX", {}), ("CA", {"1": 9.5}))),
        ],
        [
            *invalid_json_bodies(WEATHER_JSON),
            *invalid_number_bodies(WEATHER_JSON, "9.5"),
            *invalid_number_bodies(WEATHER_JSON, "3.5"),
            *(
                WEATHER_JSON.replace('"1"', f'"{m}"')
                for m in ("0", "00", "13", "001", "1\\n", "all")
            ),
            *(
                WEATHER_JSON.replace('"CA"', name)
                for name in ("12", "{}", "null", '" CA"')
            ),
            *(
                WEATHER_JSON.replace("[", f"[{x}, ")
                for x in ("null", "5", '{"state_name": "TX"}')
            ),
            WEATHER_JSON.replace('{"mean": 9.5}', "9.5"),
            WEATHER_JSON.replace("9.5", "null"),
            json.dumps(make_weather_body(("CA", {}))),
            json.dumps(make_weather_body()),
        ],
    ),
}


@pytest.mark.parametrize("feed, sound, broken", CASES.values(), ids=CASES)
def test_payload_validation_is_all_or_nothing(spark, tables, feed, sound, broken):
    payloads = [
        payload(payload_id, body) for payload_id, body in enumerate([*sound, *broken])
    ]
    data_dir = tables(**{feed.payloads.name: payloads})
    results = feed.inspect(read_source(spark, data_dir, feed.payloads)).collect()
    assert [row.body for row in sorted(results) if row.reason is None] == sound
    assert all((row.records is None) == bool(row.reason) for row in results)
    assert all(len(row.records) == 1 for row in results if row.reason is None)


def is_json(body: str) -> bool:
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize("feed, sound, _", CASES.values(), ids=CASES)
def test_fuzzed_payloads_are_accepted_only_if_valid_json(spark, tables, feed, sound, _):
    rng = Random(3)
    fragments = [*'[]{},:"\\ \n\t\0\x0c\xa0\ufeff-+.e0/#', "", "/**/"]
    fragments += ["],", '"x":[1', '"documents":[']

    def mutate(body: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.choice([rng.randrange(len(body)), len(body)])
            body = (
                body[:position]
                + rng.choice(fragments)
                + body[position + rng.randrange(2) :]
            )
        return body

    payloads = [
        payload(payload_id, mutate(rng.choice(sound))) for payload_id in range(3000)
    ]
    payloads_df = read_source(
        spark, tables(**{feed.payloads.name: payloads}), feed.payloads
    )
    accepted = [
        row.body for row in feed.inspect(payloads_df).collect() if row.reason is None
    ]
    assert accepted and [body for body in accepted if not is_json(body)] == []


def test_validation_counts_records_and_quarantines_raw_payloads(
    spark, awkward_dir, output_dir
):
    validation_df = queries.load_gate(spark, awkward_dir, output_dir)
    assert_matches_sql(validation_df.drop("reason"), "payload_verdicts", awkward_dir)
    assert all(row.accepted == (row.reason is None) for row in validation_df.collect())

    payloads_df = read_source(spark, awkward_dir, SALES_FEED.payloads)
    rejected_df = payloads_df.join(
        validation_df.where("feed = 'sales' AND NOT accepted"), "payload_id", "semi"
    )
    quarantine_df = StoredTable(spark, f"{output_dir}/rejected_payloads").read()
    assert_same_rows(
        quarantine_df.where("feed = 'sales'").select(*payloads_df.columns), rejected_df
    )


def test_validation_matches_reference_sql_on_sample_data(spark, sample_dir):
    validation_df = queries.load_gate(spark, sample_dir)
    assert_matches_sql(validation_df.drop("reason"), "payload_verdicts", sample_dir)


def test_indicator_upsert_writes_nulls_and_preserves_loaded_at(spark, tables):
    data_dir = tables(
        macro_indicators=[
            make_indicators(date(2024, 1, 1), consumer_confidence=90.0, loaded_at=None)
        ],
        macro_payloads=[
            payload(1, {"2024-02": {"consumer_confidence": {"value": 2}}}, LATER),
            payload(
                2, {"2024-01": {"consumer_confidence": 95}, "2024-02": {}}, FETCHED_AT
            ),
        ],
    )
    loaded_df = queries.macro_load(spark, data_dir)
    assert column(loaded_df, "consumer_confidence") == [None, 2.0]
    assert column(loaded_df, "loaded_at") == [None, FETCHED_AT]
    assert column(loaded_df, "last_updated") == [FETCHED_AT, LATER]


def test_weather_load_keeps_last_entry_for_duplicate_state_and_month(spark, tables):
    body = make_weather_body(("CA", {"3": 1.0, "4": 2.0}), ("CA", {"03": 5.0}))
    loaded_df = queries.weather_load(spark, tables(weather_payloads=[payload(1, body)]))
    assert column(loaded_df, "month") == ["03", "04"]
    assert column(loaded_df, "mean_temp") == [5.0, 2.0]


def test_load_creates_typed_table_and_quarantines_rejected_payloads(
    spark, tables, output_dir
):
    data_dir = tables(sales_payloads=[payload(1, SALES_JSON), payload(2, "{")])
    loaded_df = load_feed(
        SALES_FEED, read_source(spark, data_dir, SALES_FEED.payloads), output_dir
    )
    assert loaded_df.dtypes == read_source(spark, data_dir, SALES_FEED.target).dtypes
    assert column(loaded_df, "last_updated") == [datetime(2025, 2, 28)]
    rejected_df = StoredTable(spark, get_quarantine_path(SALES_FEED, output_dir)).read()
    assert column(rejected_df, "body", "payload_id") == ["{"]


def test_initial_load_writes_once_and_later_loads_preserve_quarantine(
    spark, tables, output_dir
):
    first_batch = [payload(1, SALES_JSON), payload(2, "{")]
    data_dir = tables(
        retail_sales=[make_sale(date(2023, 1, 1), 1.0)], sales_payloads=first_batch
    )
    loaded_df = queries.sales_load(spark, data_dir, output_dir)
    assert column(loaded_df, "category_445_sales") == [1, 10.5]
    assert get_target_table(spark, SALES_FEED, output_dir).version() == 1

    queries.sales_load(
        spark, tables(sales_payloads=[first_batch[1], payload(3, "[")]), output_dir
    )
    rejected_df = StoredTable(spark, get_quarantine_path(SALES_FEED, output_dir)).read()
    assert column(rejected_df, "body", "payload_id") == ["{", "["]


def test_load_rewrites_only_affected_year_partitions(spark, tables, output_dir):
    existing_rows = [make_sale(date(2023, 1, 1), 1.0), make_sale(date(2024, 1, 1), 2.0)]
    queries.sales_load(spark, tables(retail_sales=existing_rows), output_dir)
    table = get_target_table(spark, SALES_FEED, output_dir)
    partitions_before = table.folders()

    loaded_df = queries.sales_load(
        spark, tables(sales_payloads=[payload(1, SALES_JSON)]), output_dir
    )
    assert column(loaded_df, "category_445_sales") == [1.0, 10.5]
    assert column(loaded_df, "loaded_at") == [LOADED_AT, FETCHED_AT]
    assert table.folders()["2023"] == partitions_before["2023"]
    assert table.folders()["2024"] != partitions_before["2024"]


@pytest.mark.parametrize("name", ["sales_load", "macro_load", "weather_load"])
def test_load_is_idempotent(spark, awkward_dir, output_dir, name):
    load = getattr(queries, name)
    load(spark, awkward_dir, output_dir)
    assert_matches_sql(load(spark, awkward_dir, output_dir), name, awkward_dir)
