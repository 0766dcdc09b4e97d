"""Expressions on short arrays, such as the monthly values of one series."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def drop_first(values: Column, count: int | Column = 1) -> Column:
    """Return the array without its first ``count`` elements."""
    return F.slice(values, count + 1, F.size(values))


def array_add_scalar(values: Column, scalar: Column) -> Column:
    """Add ``scalar`` to every element of the array."""
    return let(scalar, lambda offset: F.transform(values, lambda x: x + offset))


def array_sum(values: Column) -> Column:
    """Sum an array of non-null numbers."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_median(values: Column) -> Column:
    """Return the exact median of the non-null elements, or null if there are none."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower_index = F.shiftright(size - 1, 1)
        upper_index = F.shiftright(size, 1)
        return (
            F.get(sorted_values, lower_index) + F.get(sorted_values, upper_index)
        ) / 2

    return let(F.sort_array(F.filter(values, lambda x: x.isNotNull())), compute_median)
