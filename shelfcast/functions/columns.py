"""General helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key, for use in ``select``, ``agg`` or ``struct``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*alias_columns(fields))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs with the same schema into one row each, with one column per field."""
    return F.inline(F.array(*structs))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(and_, conditions)


def first_match(cases: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the first label whose condition is true. A null condition counts as false."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def choose(selector: ColumnOrName, options: Mapping[object, Column]) -> Column:
    """Return the option whose key equals the selector, or null if none matches."""
    case_expr = F.when(F.lit(False), None)
    for key, value in options.items():
        case_expr = case_expr.when(as_column(selector) == key, value)
    return case_expr


def is_true(condition: Column) -> Column:
    """Check whether the condition is true, treating null as false."""
    return condition.eqNullSafe(True)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)
