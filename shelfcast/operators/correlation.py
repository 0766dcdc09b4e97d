"""Pearson correlations among row-level and month-level variables."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import clip, sum_or_zero
from shelfcast.functions.columns import choose, record
from shelfcast.operators.lookups import join_monthly
from shelfcast.sources.literals import create_literal_table


def compute_correlations(
    rows: DataFrame,
    measures: Sequence[str],
    monthly_df: DataFrame,
    indicators: Sequence[str],
) -> DataFrame:
    """Compute the correlation and pairwise-complete row count for each ordered pair of variables.

    ``measures`` are non-null columns of ``rows``. ``indicators`` are joined by month from
    ``monthly_df`` and may be null. Rows are pre-aggregated to monthly moments, so the cost per row
    doesn't grow with the number of indicators. The correlation is null for a constant variable.
    """
    variables = F.explode(F.lit([*measures, *indicators]))
    summary_exprs = {name: F.col(name) for name in measures} | {
        name: record(mean=name, least=name, greatest=name) for name in indicators
    }
    # A zero-count placeholder month keeps every pair in the result, even for empty input.
    placeholder_df = create_literal_table(rows.sparkSession, [(0,)], "n bigint")
    moments_df = join_monthly(
        _compute_monthly_moments(rows, measures), monthly_df, indicators
    )
    pairs_df = (
        moments_df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("variable_x", variables)
        .withColumn("variable_y", variables)
        .withColumns({side: choose(f"variable_{side}", summary_exprs) for side in "xy"})
    )
    is_complete_pair = F.isnotnull("x.mean") & F.isnotnull("y.mean")
    return _pool_monthly_moments(
        pairs_df.withColumn("n", F.when(is_complete_pair, F.col("n")))
    )


def _compute_monthly_moments(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each month's row count, summary statistics and covariances keyed by 'x y'."""
    pairs = list(product(measures, repeat=2))
    covariances = F.map_from_arrays(
        F.lit([f"{x} {y}" for x, y in pairs]),
        F.array(*(F.covar_pop(x, y) for x, y in pairs)),
    )
    return rows.groupBy("month").agg(
        F.count("*").alias("n"),
        *(
            record(mean=F.avg(x), least=F.min(x), greatest=F.max(x)).alias(x)
            for x in measures
        ),
        covariances.alias("covariances"),
    )


def _pool_monthly_moments(moments_df: DataFrame) -> DataFrame:
    """Combine within-month and between-month covariances into overall correlations."""
    pair_window = Window.partitionBy("variable_x", "variable_y")
    n = F.col("n")

    def deviation_from_overall_mean(side: str) -> Column:
        mean = F.col(f"{side}.mean")
        return mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)

    def comoment(a: str, b: str) -> Column:
        within_month = F.col("covariances")[
            F.concat_ws(" ", f"variable_{a}", f"variable_{b}")
        ]
        between_months = F.col(f"offset_{a}") * F.col(f"offset_{b}")
        return F.sum(n * (F.coalesce(within_month, F.lit(0.0)) + between_months))

    def has_variance(side: str) -> Column:
        valid_summary = F.when(n.isNotNull(), F.col(side))
        return F.min(valid_summary["least"]) < F.max(valid_summary["greatest"])

    coefficient = F.try_divide(
        comoment("x", "y"), F.sqrt(comoment("x", "x") * comoment("y", "y"))
    )
    return (
        moments_df.withColumns(
            {f"offset_{side}": deviation_from_overall_mean(side) for side in "xy"}
        )
        .groupBy("variable_x", "variable_y")
        .agg(
            sum_or_zero(n).alias("pairs"),
            F.when(has_variance("x") & has_variance("y"), clip(coefficient, 1.0)).alias(
                "correlation"
            ),
        )
    )
