"""The declared schema and business key of every input table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfcast.domain import INDICATORS, SALES_KEY, SERIES_KEY

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and business key.

    Log tables may deliver a row more than once. They have a ``row_id``, which only exact
    duplicates share.
    """

    name: str
    fields: tuple[StructField, ...]
    key: tuple[str, ...]
    row_id: str | None = None

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(list(self.fields))

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the declared columns. A null in a required column fails the job."""
        return rows.select(
            *(self._checked(field).alias(field.name) for field in self.fields)
        )

    def _checked(self, field: StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        if field.nullable:
            return value
        return F.coalesce(
            value, F.raise_error(f"{self.name}.{field.name} must not be null")
        )


def _required_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type, nullable=False) for name in names]


def _optional_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _build_payload_spec(name: str, *extra_id_columns: str) -> TableSpec:
    fields = (
        *_required_fields(BIGINT, "payload_id", *extra_id_columns),
        *_required_fields(TIMESTAMP, "fetched_at"),
        *_optional_fields(STRING, "body"),
    )
    return TableSpec(name, fields, key=("payload_id",), row_id="payload_id")


SALES_MEASURES = (
    "category_445_sales",
    "category_445_share",
    "category_448_sales",
    "category_448_share",
    "national_445_total",
    "national_448_total",
)
CLIMATE_MEASURES = (
    "mean_temp",
    "mean_pressure",
    "mean_humidity",
    "mean_wind",
    "mean_precipitation",
    "mean_clouds",
    "sunshine_hours_total",
)
# Daily station measurements, in the same order as the climate measures they roll up to.
READING_MEASURES = (
    "temperature",
    "pressure",
    "humidity",
    "wind",
    "precipitation",
    "clouds",
    "sunshine_hours",
)

RETAIL_SALES = TableSpec(
    "retail_sales",
    (
        *_required_fields(BIGINT, "retailer_id"),
        *_required_fields(DATE, "month"),
        *_required_fields(STRING, "state"),
        *_required_fields(DOUBLE, *SALES_MEASURES),
        *_required_fields(TIMESTAMP, "last_updated"),
        *_optional_fields(TIMESTAMP, "loaded_at"),
    ),
    key=SALES_KEY,
)

MACRO_INDICATORS = TableSpec(
    "macro_indicators",
    (
        *_required_fields(DATE, "month"),
        *_optional_fields(DOUBLE, *INDICATORS),
        *_required_fields(TIMESTAMP, "last_updated"),
        *_optional_fields(TIMESTAMP, "loaded_at"),
    ),
    key=("month",),
)

WEATHER_STATS = TableSpec(
    "weather_stats",
    (
        *_required_fields(STRING, "state", "month"),
        *_required_fields(DOUBLE, *CLIMATE_MEASURES),
        *_optional_fields(TIMESTAMP, "loaded_at"),
    ),
    key=("state", "month"),
)

WEATHER_READINGS = TableSpec(
    "weather_readings",
    (
        *_required_fields(BIGINT, "reading_id", "station_id"),
        *_optional_fields(STRING, "state"),
        *_required_fields(TIMESTAMP, "observed_at"),
        *_optional_fields(DOUBLE, *READING_MEASURES),
        *_required_fields(TIMESTAMP, "received_at"),
    ),
    key=("station_id", "observed_at"),
    row_id="reading_id",
)

BUSINESS_PERFORMANCE = TableSpec(
    "business_performance",
    (
        *_required_fields(BIGINT, "report_id", "retailer_id"),
        *_optional_fields(DATE, "month"),
        *_optional_fields(STRING, "state", "category_code"),
        *_optional_fields(DOUBLE, "inventory_value", "storage_cost", "insurance_cost"),
        *_optional_fields(DOUBLE, "obsolescence_cost", "total_carrying_cost"),
        *_optional_fields(BIGINT, "stockout_events"),
        *_optional_fields(DOUBLE, "total_demand", "lost_sales_value"),
        *_optional_fields(DOUBLE, "labor_hours_planned", "labor_hours_actual"),
        *_optional_fields(TIMESTAMP, "decision_request_time", "decision_made_time"),
        *_required_fields(TIMESTAMP, "loaded_at"),
    ),
    key=(*SALES_KEY, "category_code"),
    row_id="report_id",
)

FORECAST_LOG = TableSpec(
    "forecast_log",
    (
        *_required_fields(BIGINT, "forecast_id", "retailer_id"),
        *_optional_fields(DATE, "month"),
        *_optional_fields(STRING, "state", "model_name"),
        *_required_fields(TIMESTAMP, "issued_at"),
        *_optional_fields(DOUBLE, "forecast_445_sales", "forecast_448_sales"),
    ),
    key=(*SALES_KEY, "model_name", "issued_at"),
    row_id="forecast_id",
)

LEAD_TIMES = TableSpec(
    "lead_times",
    (
        *_required_fields(BIGINT, "term_id", "retailer_id"),
        *_optional_fields(STRING, "state", "category_code"),
        *_optional_fields(BIGINT, "lead_days"),
        *_required_fields(DATE, "valid_from"),
    ),
    key=(*SERIES_KEY, "category_code", "valid_from"),
    row_id="term_id",
)

PURCHASE_ORDERS = TableSpec(
    "purchase_orders",
    (
        *_required_fields(BIGINT, "order_id", "retailer_id"),
        *_optional_fields(STRING, "state", "category_code"),
        *_optional_fields(DOUBLE, "order_value"),
        *_required_fields(DATE, "ordered_on"),
        *_optional_fields(DATE, "received_on", "cancelled_on"),
    ),
    key=("order_id",),
    row_id="order_id",
)

SALES_PAYLOADS = _build_payload_spec("sales_payloads", "retailer_id")
MACRO_PAYLOADS = _build_payload_spec("macro_payloads")
WEATHER_PAYLOADS = _build_payload_spec("weather_payloads")

SOURCES = {
    spec.name: spec
    for spec in (
        RETAIL_SALES,
        MACRO_INDICATORS,
        WEATHER_STATS,
        WEATHER_READINGS,
        BUSINESS_PERFORMANCE,
        FORECAST_LOG,
        LEAD_TIMES,
        PURCHASE_ORDERS,
        SALES_PAYLOADS,
        MACRO_PAYLOADS,
        WEATHER_PAYLOADS,
    )
}
