"""Trailing-window statistics that exclude the current row.

Spark re-aggregates a sliding window frame for every row, without code generation. For one-year
frames, selecting the values as lag columns and using plain arithmetic is about three times as fast.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.series import MonthlySeries


def with_trailing_moments(
    rows: DataFrame,
    series: MonthlySeries,
    output_cols: Mapping[str, tuple[str, str]],
    window_size: int,
) -> DataFrame:
    """Add the mean and sample standard deviation of up to ``window_size`` preceding rows.

    ``output_cols`` maps each non-null input column to its mean and standard deviation column names.
    Values are summed as offsets from the lag-1 value. This preserves precision and gives a constant
    series an exact mean and a standard deviation of zero.
    """
    over_clause = _build_over_clause(series)
    window_exprs = [f"least(row_number() {over_clause} - 1, {window_size}) AS _count"]
    count, moments = F.col("_count"), {}
    for column, (mean_col, stddev_col) in output_cols.items():
        # Non-nullable lags avoid null checks, which would make the generated method
        # too large for the JVM to compile.
        non_null_expr = f"coalesce({column}, double('NaN'))"
        lags = range(1, window_size + 1)
        window_exprs += [
            f"lag({non_null_expr}, {lag}, 0D) {over_clause} AS _{column}_{lag}"
            for lag in lags
        ]
        offsets = [
            f"if(_count < {lag}, 0D, _{column}_{lag} - _{column}_1)" for lag in lags
        ]
        total = F.expr(" + ".join(offsets))
        sum_squares = F.expr(" + ".join(f"{offset} * {offset}" for offset in offsets))
        moments[mean_col] = F.col(f"_{column}_1") + F.try_divide(total, count)
        variance = F.try_divide(
            count * sum_squares - total * total, count * (count - 1)
        )
        moments[stddev_col] = F.sqrt(variance)
    return (
        rows.selectExpr("*", *window_exprs)
        .withColumns(moments)
        .select(*rows.columns, *moments)
    )


def with_trailing_trimmed_mean(
    rows: DataFrame,
    series: MonthlySeries,
    output_cols: Mapping[str, str],
    window_size: int,
) -> DataFrame:
    """Add the trimmed mean of the non-null values in up to ``window_size`` preceding rows.

    ``output_cols`` maps each input column to its mean column name. The minimum and maximum are
    excluded when there are more than two values.
    """
    lag_exprs, means = [], {}
    for column, mean_col in output_cols.items():
        lag_cols = {lag: f"_{column}_{lag}" for lag in range(1, window_size + 1)}
        lag_exprs += [
            f"lag({column}, {lag}) {_build_over_clause(series)} AS {name}"
            for lag, name in lag_cols.items()
        ]
        lag_cols_sql = ", ".join(lag_cols.values())
        min_max_sum = F.expr(f"least({lag_cols_sql}) + greatest({lag_cols_sql})")
        total = F.expr(" + ".join(f"coalesce({name}, 0)" for name in lag_cols.values()))
        count = F.expr(
            " + ".join(f"int({name} IS NOT NULL)" for name in lag_cols.values())
        )
        trimmed_mean = F.when(count > 2, (total - min_max_sum) / (count - 2))
        means[mean_col] = trimmed_mean.otherwise(F.try_divide(total, count))
    return (
        rows.selectExpr("*", *lag_exprs)
        .withColumns(means)
        .select(*rows.columns, *means)
    )


def _build_over_clause(series: MonthlySeries) -> str:
    partition_clause = f"PARTITION BY {', '.join(series.keys)}" if series.keys else ""
    return f"OVER ({partition_clause} ORDER BY {series.month})"
