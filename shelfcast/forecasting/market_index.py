"""A like-for-like sales index that is robust to openings, closings and missing months.

Log sales are modeled with series and month fixed effects. There are too many series to solve for
directly, but demeaning each series eliminates its effect exactly. This leaves one normal equation
per month: Spark aggregates them over all rows, and the driver solves a system whose size is bounded
by the number of months.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.domain import CATEGORIES
from shelfcast.forecasting.series import positive_histories
from shelfcast.functions.arrays import array_sum, array_add_scalar
from shelfcast.functions.columns import flag
from shelfcast.sources.literals import create_literal_table

_SCHEMA = "category string, month date, series bigint, sales_index double"


def compute_like_for_like_index(sales: DataFrame) -> DataFrame:
    """Compute each category's monthly sales index, with its first month as base 100.

    The index is null for months not connected to the base month by a chain of shared series.
    """
    calendar = sorted(month for (month,) in sales.select("month").distinct().collect())
    equations = (
        sorted(_build_month_equations(sales, calendar).collect()) if calendar else []
    )
    rows = [
        row
        for category in CATEGORIES
        for row in _solve([eq for eq in equations if eq.category == category], calendar)
    ]
    return create_literal_table(sales.sparkSession, rows, _SCHEMA)


def _build_month_equations(sales: DataFrame, calendar: list[date]) -> DataFrame:
    """Compute the series count, summed deviations and month overlap vector per category and month.

    A series of n months adds 1/n to the overlap of each pair of its months. Series that cover the
    same months are pre-aggregated, so each coverage pattern is processed only once.
    """
    log_sales, months = F.col("logs"), F.col("months")
    deviations = array_add_scalar(log_sales, -array_sum(log_sales) / F.size(log_sales))
    coverage_patterns = (
        positive_histories(sales)
        .where(F.size("points") > 0)
        .withColumn("logs", F.transform("points.sales", lambda value: F.log(value)))
        .groupBy("category", F.col("points.month").alias("months"))
        .agg(
            F.count("*").alias("series"),
            vector_to_array(Summarizer.sum(array_to_vector(deviations))).alias(
                "deviations"
            ),
        )
    )
    weight = F.col("series") / F.size(months)
    overlap = F.transform(
        F.lit(calendar), lambda month: weight * flag(F.array_contains(months, month))
    )
    return (
        coverage_patterns.withColumn("overlap", array_to_vector(overlap))
        .select(
            "category",
            "series",
            "overlap",
            F.inline(F.arrays_zip("months", "deviations")),
        )
        .groupBy("category", F.col("months").alias("month"))
        .agg(
            F.sum("series").alias("series"),
            F.sum("deviations").alias("deviation"),
            vector_to_array(Summarizer.sum(F.col("overlap"))).alias("overlap"),
        )
    )


def _solve(equations: list[Row], calendar: list[date]) -> Iterator[tuple]:
    """Solve one category's equations, which must be sorted by month, and yield its index rows."""
    if not equations:
        return
    month_indices = np.searchsorted(calendar, [row.month for row in equations])
    overlap = np.array([row.overlap for row in equations])[:, month_indices]
    matrix = np.diag([row.series for row in equations]) - overlap
    deviations = np.array([row.deviation for row in equations])

    free_indices = np.flatnonzero(_find_connected_months(overlap > 0))[1:]
    effects = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], deviations[free_indices]
    )
    sales_index = {
        0: 100.0,
        **dict(
            zip(free_indices.tolist(), (100 * np.exp(effects)).tolist(), strict=True)
        ),
    }
    for i, row in enumerate(equations):
        yield row.category, row.month, row.series, sales_index.get(i)


def _find_connected_months(adjacency: np.ndarray) -> np.ndarray:
    reachable = adjacency[0]
    while (expanded := adjacency[reachable].any(axis=0)).sum() > reachable.sum():
        reachable = expanded
    return reachable
