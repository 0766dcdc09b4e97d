"""Helpers for applying one expression to the columns of every product category."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.domain import CATEGORIES
from shelfcast.functions.columns import choose


def category_column_names(*templates: str) -> list[str]:
    """Expand the templates into column names, ordered by category."""
    return [
        template.format(category) for category in CATEGORIES for template in templates
    ]


def per_category(
    output_template: str, func: Callable[..., Column], *inputs: str, **kwargs: object
) -> dict[str, Column]:
    """Build one output column per category by applying ``func`` to its ``inputs`` columns.

    ``per_category("log_{}", F.log, "sales_{}")`` returns log_445 and log_448 for ``withColumns``.
    """
    return {
        output_template.format(category): func(
            *(F.col(template.format(category)) for template in inputs), **kwargs
        )
        for category in CATEGORIES
    }


def column_for_category(category_col: str, template: str) -> Column:
    """Select the templated column that matches each row's category code in ``category_col``."""
    return choose(
        category_col,
        {category: F.col(template.format(category)) for category in CATEGORIES},
    )
