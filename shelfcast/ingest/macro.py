"""Macroeconomic feed. Each payload maps months to their economic indicators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.domain import INDICATORS
from shelfcast.functions.columns import any_of, record
from shelfcast.ingest.payloads import Feed, parse_month
from shelfcast.sources.schemas import MACRO_INDICATORS, MACRO_PAYLOADS

# Parse indicators as variants so that a non-object indicator counts as missing, not invalid.
_DOCUMENT_SCHEMA = (
    f"map<string, struct<{', '.join(f'{name}: variant' for name in INDICATORS)}>>"
)


def _parse_indicator_value(indicator: Column) -> Column:
    """Parse the indicator's value, returning null if missing or NaN if not a JSON number."""
    # Serializing to JSON keeps strings quoted, so "4.5" is not accepted as a number.
    value_json = F.to_json(F.try_variant_get(indicator, "$.value", "variant"))
    return F.coalesce(
        value_json.try_cast("double"), F.when(value_json != "null", float("nan"))
    )


def _extract_records(document: Column) -> Column:
    def parse_month_entry(entry: Column) -> Column:
        values = {
            name: _parse_indicator_value(entry["value"][name]) for name in INDICATORS
        }
        return record(month=parse_month(entry["key"]), **values)

    return F.transform(F.map_entries(document), parse_month_entry)


def _build_rejection_rules(document: Column, records: Column) -> dict[str, Column]:
    return {
        "a key isn't a month": F.exists(records, lambda row: row["month"].isNull()),
        "a month holds no object": F.exists(
            F.map_values(document), lambda month: month.isNull()
        ),
        "an indicator's value isn't a number": F.exists(
            records, lambda row: any_of(F.isnan(row[name]) for name in INDICATORS)
        ),
    }


# loaded_at records a month's first load and last_updated its latest. Freshness checks read
# loaded_at, so revisions alone don't make this table look fresh.
MACRO_FEED = Feed(
    "macro",
    MACRO_PAYLOADS,
    MACRO_INDICATORS,
    _DOCUMENT_SCHEMA,
    _extract_records,
    _build_rejection_rules,
    stamped=("last_updated", "loaded_at"),
    insert_only=("loaded_at",),
)
