"""Reshaping operators: category unpivoting, unions and subtotals."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame

from shelfcast.domain import CATEGORIES
from shelfcast.functions.columns import alias_columns

SUBTOTAL = "ALL"


def unpivot_categories(
    rows: DataFrame, id_cols: Sequence[str], **templates: str
) -> DataFrame:
    """Unpivot category columns into one row per input row and category, without a shuffle.

    ``unpivot_categories(rows, ["month"], sales="category_{}_sales")`` returns the columns month,
    category and sales.
    """

    def build_struct_expr(category: str) -> str:
        fields = (
            f"{template.format(category)} AS {name}"
            for name, template in templates.items()
        )
        return f"struct('{category}' AS category, {', '.join(fields)})"

    return rows.selectExpr(
        *id_cols, f"inline(array({', '.join(map(build_struct_expr, CATEGORIES))}))"
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; ``fill_missing`` fills missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def with_subtotals(
    rows: DataFrame, dimensions: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate over a cube of the string dimensions, labeling rolled-up dimensions 'ALL'.

    Spark replicates each row for every grouping set, so pass pre-aggregated rows.
    """
    return (
        rows.cube(*dimensions)
        .agg(*alias_columns(measures))
        .fillna(SUBTOTAL, list(dimensions))
    )
