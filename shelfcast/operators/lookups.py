"""Lookup joins that enrich rows with macro, climate and sales data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import SALES_KEY
from shelfcast.functions.dates import month_code


def join_monthly(
    rows: DataFrame, monthly_df: DataFrame, columns: Iterable[str], how: str = "left"
) -> DataFrame:
    """Join columns from a lookup table that has one row per month.

    The lookup is broadcast: it has at most twelve rows a year, regardless of the size of ``rows``.
    """
    columns = list(columns)
    joined_df = rows.join(
        F.broadcast(monthly_df.select("month", *columns)), "month", how
    )
    return joined_df.select(*rows.columns, *columns)


def join_climate(
    rows: DataFrame, climate_df: DataFrame, columns: Iterable[str], how: str = "left"
) -> DataFrame:
    """Join climate columns on state and month of the year.

    The number of states is unbounded, so there is no broadcast hint. Spark broadcasts the climate
    table if it is below the session's broadcast threshold, and shuffles it otherwise.
    """
    columns = list(columns)
    normals_df = climate_df.select(
        "state", F.col("month").alias("month_code"), *columns
    )
    keyed_df = rows.withColumn("month_code", month_code("month"))
    return keyed_df.join(normals_df, ["state", "month_code"], how).select(
        *rows.columns, *columns
    )


def join_sales(rows: DataFrame, sales_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table that has one row per retailer, month and state.

    Tables at this grain are the largest, but a few compressed columns can look small enough to
    broadcast. The hint forces a sort-merge join, which can spill to disk and lets adaptive query
    execution split skewed partitions.
    """
    return rows.join(sales_df.hint("merge"), list(SALES_KEY), how)
