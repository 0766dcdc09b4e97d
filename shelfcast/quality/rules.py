"""Evaluate declarative data quality rules in a single pass over each table."""

from collections import defaultdict
from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import ColumnOrName, as_column, explode_structs
from shelfcast.models.catalog import Catalog
from shelfcast.operators.reshape import union_all

PASS, FAIL = "pass", "fail"


class Rule(Protocol):
    """A check that can be evaluated as a single aggregate expression over one table."""

    table: str

    def outcome(self) -> Column:
        """Return an aggregate struct that becomes the rule's row in the report."""


def evaluate_rules(tables: Catalog, rules: Iterable[Rule]) -> DataFrame:
    """Return one row per rule. Rules on the same table share a single column-pruned scan."""
    outcomes = defaultdict(list)
    for rule in rules:
        outcomes[rule.table].append(rule.outcome())
    return union_all(
        tables[name].select(explode_structs(exprs)) for name, exprs in outcomes.items()
    )


def pass_if_zero(violation_count: ColumnOrName) -> Column:
    """Return a status column: ``PASS`` if the violation count is zero, otherwise ``FAIL``."""
    return F.when(as_column(violation_count) == 0, PASS).otherwise(FAIL)
