"""Streaming job that computes forecast accuracy from the forecast log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.domain import SALES_KEY
from shelfcast.functions.categories import category_column_names, per_category
from shelfcast.functions.columns import alias_columns
from shelfcast.models.accuracy import PERCENTAGE_ERROR, with_actuals
from shelfcast.sources.schemas import FORECAST_LOG, RETAIL_SALES
from shelfcast.sources.stored import StoredTable
from shelfcast.streaming.totals import IncrementalAggregationJob, add

_ERROR_SUM, _SCORED = "error_sum_{}", "scored_{}"


class ForecastMape(IncrementalAggregationJob):
    """Maintain each retailer's monthly forecast MAPE against a static ``sales`` table.

    A stream-static join would shuffle all sales in every micro-batch, without adaptive query
    execution. New forecasts are therefore staged in a table and joined in batch mode, so only the
    affected sales months are read, small batches are broadcast, and skewed keys are split.
    """

    name = "stream_forecast_mape"
    source = FORECAST_LOG
    fixed = (RETAIL_SALES,)
    key = ("retailer_id", "month")
    merges = dict.fromkeys(
        ["forecasts", *category_column_names(_ERROR_SUM, _SCORED)], add
    )

    def __init__(self, spark: SparkSession, output_dir: str, sales: DataFrame) -> None:
        super().__init__(spark, output_dir)
        self._sales = sales
        self._new_forecasts = StoredTable(spark, f"{self.folder}/new_forecasts")

    def totals_of(self, batch_df: DataFrame) -> DataFrame:
        self._new_forecasts.overwrite(batch_df)
        forecasts = self._new_forecasts.read()
        months = [month for (month,) in forecasts.select("month").distinct().collect()]
        join_keys = forecasts.select(*SALES_KEY).distinct()
        sales = self._sales.where(F.col("month").isin(months))
        joined = with_actuals(
            forecasts, sales.join(join_keys, list(SALES_KEY), "left_semi")
        )
        return joined.groupBy(*self.key).agg(
            F.count("*").alias("forecasts"),
            *alias_columns(per_category(_ERROR_SUM, F.sum, PERCENTAGE_ERROR)),
            *alias_columns(per_category(_SCORED, F.count, PERCENTAGE_ERROR)),
        )

    def result(self) -> DataFrame:
        mape_columns = per_category("mape_{}", F.try_divide, _ERROR_SUM, _SCORED)
        return (
            super()
            .result()
            .select(*self.key, "forecasts", *alias_columns(mape_columns))
        )
