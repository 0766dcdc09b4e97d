"""Backfill the sales table from payloads, one year at a time."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.ingest.load import read_initial_rows, get_target_table
from shelfcast.ingest.sales import SALES_FEED
from shelfcast.plans.steps import StepLog
from shelfcast.sources.schemas import RETAIL_SALES
from shelfcast.sources.scratch import new_scratch_path
from shelfcast.sources.stored import StoredTable

FIRST_YEAR = 2019


def backfill_sales(
    payloads_df: DataFrame,
    output_dir: str,
    years: Iterable[int] | None = None,
    run: str = "backfill",
) -> DataFrame:
    """Upsert the payload records for the given years into the stored sales table.

    Existing rows with no matching record are preserved. If ``years`` is omitted, all years in the
    payloads from 2019 onward are loaded. The payloads are parsed once, then each year's partition
    is published atomically. Restarting with the same ``run`` name loads only unfinished years; use
    a new name to reload a year.
    """
    spark = payloads_df.sparkSession
    target_table = get_target_table(spark, SALES_FEED, output_dir)
    target_table.create_if_missing(read_initial_rows(spark, SALES_FEED, output_dir))
    step_log = StepLog(spark, output_dir, run)

    year = F.year("month")
    year_filter = (year >= FIRST_YEAR) & ~year.cast("string").isin(step_log.finished())
    if years is not None:
        year_filter &= year.isin(list(years))
    records_df = SALES_FEED.accepted_records(payloads_df).where(year_filter)
    staging_table = StoredTable(
        spark, new_scratch_path(spark, "backfill"), partition_by=year
    )
    staging_table.append(RETAIL_SALES.conform(SALES_FEED.newest(records_df)))

    def publish_year(partition: str) -> None:
        merged_df = SALES_FEED.apply(
            target_table.read([partition]), staging_table.read([partition])
        )
        target_table.replace_partitions(merged_df, [partition])

    for partition in sorted(staging_table.folders()):
        step_log.run(partition, partial(publish_year, partition))
    return target_table.read()
