"""Ratios and error metrics that return null instead of failing when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.columns import ColumnOrName, as_column


def positive(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise null."""
    value = as_column(value)
    return F.when(value > 0, value)


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def excess(value: Column, limit: Column) -> Column:
    """Return ``value - limit`` floored at 0, or null if either input is null."""
    return F.when(value <= limit, 0.0).otherwise(value - limit)


def log_bin(value: ColumnOrName, bins_per_unit: int) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in the value."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * bins_per_unit)


def growth(value: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return the relative change from ``earlier``, or null if ``earlier`` is null or zero."""
    return F.try_divide(as_column(value) - as_column(earlier), earlier)


def percentage_error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the absolute percentage error, or null if ``actual`` is not positive."""
    return 100 * F.abs(as_column(actual) - as_column(forecast)) / positive(actual)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a group's values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that meet the condition, ignoring null conditions."""
    return F.avg(condition.cast("double"))


def ratio_of_sums(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two sums over a group's rows where both values are non-null."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return F.try_divide(
        F.sum(F.when(denominator.isNotNull(), numerator)),
        F.sum(F.when(numerator.isNotNull(), denominator)),
    )


def nearly_equal(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether two numbers are equal within a relative tolerance. Null equals only null."""
    is_close = F.abs(left - right) <= tolerance * F.greatest(F.abs(left), F.abs(right))
    return F.coalesce(is_close, left.eqNullSafe(right))
