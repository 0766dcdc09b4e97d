"""Streaming jobs for sales ingestion and stock alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.domain import SALES_TEMPLATE, SALES_COLUMNS, SALES_KEY, SERIES_KEY
from shelfcast.ingest.load import get_quarantine_path, get_validation_results
from shelfcast.ingest.payloads import APPLY_ORDER, rejected
from shelfcast.ingest.sales import SALES_FEED
from shelfcast.models.marts import MAINTAIN, RECOMMENDATION, with_recommendations
from shelfcast.models.metrics import MEAN_DEMAND, SAFETY_STOCK, with_safety_stock
from shelfcast.operators.reshape import unpivot_categories
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.schemas import RETAIL_SALES, SALES_PAYLOADS
from shelfcast.sources.scratch import cached
from shelfcast.streaming.job import StreamJob


class SalesLoad(StreamJob):
    """Upsert incoming sales payloads into a table seeded with the ``initial`` rows.

    Each row stores its source payload's metadata, so the latest payload takes precedence regardless
    of arrival order. A micro-batch writes only its own records and never reads the target table.
    """

    name = "stream_sales_load"
    source = SALES_PAYLOADS
    fixed = (RETAIL_SALES,)

    def __init__(
        self, spark: SparkSession, output_dir: str, initial: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.table = KeyedTable(
            spark, f"{self.folder}/retail_sales", SALES_KEY, APPLY_ORDER
        )
        quarantine_path = get_quarantine_path(SALES_FEED, self.folder)
        self.quarantine = KeyedTable(spark, quarantine_path, SALES_PAYLOADS.key)
        # Nulls sort first, so any incoming record supersedes an initial row.
        null_metadata = {
            "fetched_at": F.lit(None).cast("timestamp_ntz"),
            "payload_id": F.lit(None).cast("long"),
            "position": F.lit(None).cast("int"),
        }
        self.table.create_if_missing(
            RETAIL_SALES.conform(initial).withColumns(null_metadata)
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(get_validation_results(SALES_FEED, batch_df)) as validation_results:
            self.quarantine.upsert(rejected(validation_results).distinct())
            self.table.upsert(SALES_FEED.newest(SALES_FEED.flatten(validation_results)))

    def result(self) -> DataFrame:
        return self.table.read().drop(*APPLY_ORDER)


class StockAlerts(StreamJob):
    """Maintain alerts for sales outside the safety stock band.

    The state store holds each series' monthly sales, so its size is bounded by the month count.
    Each micro-batch recomputes the affected series and replaces their alerts, so a late-arriving
    month can add, update or retract alerts for subsequent months.
    """

    name = "stream_stock_alerts"
    source = RETAIL_SALES

    _ALERT_COLUMNS = {
        "sales": SALES_TEMPLATE,
        "avg_sales": MEAN_DEMAND,
        "safety_stock": SAFETY_STOCK,
        "recommendation": RECOMMENDATION,
    }

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.table = KeyedTable(spark, f"{self.folder}/result", SERIES_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        monthly_sales = F.collect_set(F.struct("month", *SALES_COLUMNS))
        return stream_df.groupBy(*SERIES_KEY).agg(monthly_sales.alias("months"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = batch_df.select(*SERIES_KEY, F.inline_outer("months"))
        actions = unpivot_categories(
            with_recommendations(with_safety_stock(sales)),
            SALES_KEY,
            **self._ALERT_COLUMNS,
        )
        alert = F.when(
            F.col("recommendation") != MAINTAIN,
            F.struct("month", "category", *self._ALERT_COLUMNS),
        )
        self.table.upsert(
            actions.groupBy(*SERIES_KEY).agg(F.collect_list(alert).alias("alerts"))
        )

    def result(self) -> DataFrame:
        alerts = self.table.read().select(*SERIES_KEY, F.inline("alerts"))
        return alerts.select(*SALES_KEY, "category", *self._ALERT_COLUMNS)
