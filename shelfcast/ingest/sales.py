"""The sales feed: one retailer's monthly sales, with national totals and a per-state breakdown."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.domain import (
    CATEGORIES,
    NATIONAL_TOTAL_TEMPLATE,
    SALES_TEMPLATE,
    SALES_COLUMNS,
    SHARE_TEMPLATE,
    SHARE_COLUMNS,
)
from shelfcast.functions.columns import any_of, record
from shelfcast.ingest.payloads import MAX_STATE_LENGTH, Feed, parse_date, parse_month
from shelfcast.sources.schemas import RETAIL_SALES, SALES_PAYLOADS

_DOCUMENT_SCHEMA = """struct<
    metadata: struct<last_updated: string>,
    sales_data: map<string, struct<
        national_total: struct<category_445: double, category_448: double>,
        states: map<string, struct<
            category_445: struct<sales_value: double, state_share: double>,
            category_448: struct<sales_value: double, state_share: double>>>>>>"""


def _extract_records(document: Column) -> Column:
    last_updated = parse_date(document["metadata"]["last_updated"]).cast(
        "timestamp_ntz"
    )

    def parse_month_entry(entry: Column) -> Column:
        return record(
            month=parse_month(entry["key"]), updated=last_updated, data=entry["value"]
        )

    def build_state_records(month: Column) -> Column:
        states = F.map_entries(month["data"]["states"])
        return F.transform(states, lambda state: _build_record(month, state))

    months = F.transform(F.map_entries(document["sales_data"]), parse_month_entry)
    return F.flatten(F.transform(months, build_state_records))


def _build_record(month: Column, state: Column) -> Column:
    measures = {}
    for category in CATEGORIES:
        field = f"category_{category}"
        measures[SALES_TEMPLATE.format(category)] = state["value"][field]["sales_value"]
        measures[SHARE_TEMPLATE.format(category)] = state["value"][field]["state_share"]
        measures[NATIONAL_TOTAL_TEMPLATE.format(category)] = month["data"][
            "national_total"
        ][field]
    return record(
        month=month["month"],
        state=state["key"],
        last_updated=month["updated"],
        **measures,
    )


def _build_rejection_rules(document: Column, records: Column) -> dict[str, Column]:
    months = document["sales_data"]

    def is_incomplete(month: Column) -> Column:
        totals = (
            month["national_total"][f"category_{category}"] for category in CATEGORIES
        )
        return month["states"].isNull() | any_of(total.isNull() for total in totals)

    def has_null_measure(row: Column) -> Column:
        return any_of(row[name].isNull() for name in (*SALES_COLUMNS, *SHARE_COLUMNS))

    return {
        "last_updated isn't a real date": parse_date(
            document["metadata"]["last_updated"]
        ).isNull(),
        "a key isn't a month": F.exists(
            F.map_keys(months), lambda key: parse_month(key).isNull()
        ),
        "a month lacks its totals or its states": F.exists(
            F.map_values(months), is_incomplete
        ),
        "a state lacks its sales or its shares": F.exists(records, has_null_measure),
        "a state code is too long": F.exists(
            records, lambda row: F.length(row["state"]) > MAX_STATE_LENGTH
        ),
    }


SALES_FEED = Feed(
    "sales",
    SALES_PAYLOADS,
    RETAIL_SALES,
    _DOCUMENT_SCHEMA,
    _extract_records,
    _build_rejection_rules,
    partitioned_by_year=True,
)
