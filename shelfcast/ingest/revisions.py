"""Metrics on how much the feeds revise previously published values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import INDICATORS, SALES_TEMPLATE, SALES_COLUMNS, SALES_KEY
from shelfcast.functions.arithmetic import growth, sum_or_zero
from shelfcast.functions.columns import explode_structs, record
from shelfcast.ingest.payloads import APPLY_ORDER
from shelfcast.operators.merge import get_latest_records
from shelfcast.operators.reshape import unpivot_categories


def sales_revisions(sales_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Count added, revised and unchanged rows and measure the revisions, per month and category."""
    stored_df = sales_df.select(*SALES_KEY, F.struct(*SALES_COLUMNS).alias("stored"))
    incoming_df = get_latest_records(records_df, SALES_KEY, APPLY_ORDER, SALES_COLUMNS)
    comparison_df = unpivot_categories(
        stored_df.join(incoming_df, list(SALES_KEY), "full"),
        ["month"],
        before=f"stored.{SALES_TEMPLATE}",
        incoming=SALES_TEMPLATE,
    )
    before = F.col("before")
    after = F.coalesce("incoming", "before")
    revision_pct = F.when(after != before, 100 * F.abs(growth(after, before)))
    return comparison_df.groupBy("month", "category").agg(
        F.count_if(before.isNull()).alias("added"),
        F.count_if(after != before).alias("revised"),
        F.count_if(after == before).alias("unchanged"),
        sum_or_zero(before).alias("sales_before"),
        F.sum(after).alias("sales_after"),
        F.avg(revision_pct).alias("mean_revision_pct"),
    )


def compute_indicator_revisions(records_df: DataFrame) -> DataFrame:
    """Compare the first and latest published values for each month and indicator.

    Large revisions identify the indicators for which a backtest must use point-in-time values.
    """
    indicator_values = explode_structs(
        record(indicator=F.lit(name), value=name) for name in INDICATORS
    )
    publication_order = F.struct(*APPLY_ORDER)
    return (
        records_df.select("month", *APPLY_ORDER, indicator_values)
        .where(F.isnotnull("value"))
        .groupBy("month", "indicator")
        .agg(
            F.min("fetched_at").alias("first_published_at"),
            F.min_by("value", publication_order).alias("first_value"),
            F.max_by("value", publication_order).alias("latest_value"),
            (F.max("value") - F.min("value")).alias("value_range"),
        )
        .withColumn("revision", F.col("latest_value") - F.col("first_value"))
    )
