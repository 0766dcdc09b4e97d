"""The climate feed: per-state weather statistics, keyed by month of the year."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.columns import any_of, record
from shelfcast.ingest.payloads import MAX_STATE_LENGTH, Feed
from shelfcast.sources.schemas import CLIMATE_MEASURES, WEATHER_PAYLOADS, WEATHER_STATS

# Metrics that payloads report as monthly means.
_WEATHER_METRICS = ("temp", "pressure", "humidity", "wind", "precipitation", "clouds")
_MONTH_OF_YEAR_PATTERN = r"\A(0?[1-9]|1[0-2])\z"

# Read the state as a variant, because a string field would also accept numbers and objects.
_DOCUMENT_SCHEMA = f"""struct<weather_data: array<struct<
    state_name: variant,
    monthly_weather: map<string, struct<
        {", ".join(f"{name}: struct<mean: double>" for name in _WEATHER_METRICS)},
        sunshine_hours_total: double>>>>>"""


def _extract_records(document: Column) -> Column:
    def build_month_records(state_entry: Column) -> Column:
        months = F.map_entries(state_entry["monthly_weather"])
        return F.transform(
            months,
            lambda month: _build_record(state_entry, month["key"], month["value"]),
        )

    return F.flatten(F.transform(document["weather_data"], build_month_records))


def _build_record(state_entry: Column, month: Column, weather: Column) -> Column:
    return record(
        state=state_entry["state_name"].cast("string"),
        month=F.when(month.rlike(_MONTH_OF_YEAR_PATTERN), F.lpad(month, 2, "0")),
        **{f"mean_{name}": weather[name]["mean"] for name in _WEATHER_METRICS},
        sunshine_hours_total=weather["sunshine_hours_total"],
    )


def _build_rejection_rules(document: Column, records: Column) -> dict[str, Column]:
    state_entries = document["weather_data"]

    def has_invalid_state(state_entry: Column) -> Column:
        state_name = state_entry["state_name"]
        is_string = F.schema_of_variant(state_name).eqNullSafe("STRING")
        return ~is_string | (F.length(state_name.cast("string")) > MAX_STATE_LENGTH)

    return {
        "a state code is missing or too long": F.exists(
            state_entries, has_invalid_state
        ),
        "a state lacks months": F.exists(
            state_entries, lambda entry: entry["monthly_weather"].isNull()
        ),
        "a key isn't a month of the year": F.exists(
            records, lambda row: row["month"].isNull()
        ),
        "a month lacks a measure": F.exists(
            records, lambda row: any_of(row[name].isNull() for name in CLIMATE_MEASURES)
        ),
    }


WEATHER_FEED = Feed(
    "weather",
    WEATHER_PAYLOADS,
    WEATHER_STATS,
    _DOCUMENT_SCHEMA,
    _extract_records,
    _build_rejection_rules,
)
