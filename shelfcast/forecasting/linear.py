"""Save, load and apply one linear model per category."""

from collections import defaultdict

from pyspark.sql import Column, SparkSession

from shelfcast.functions.columns import choose
from shelfcast.operators.regression import INTERCEPT, LinearModel
from shelfcast.sources.stored import StoredTable, publish_literal

CategoryModels = dict[str, LinearModel]

_SCHEMA = "category string, term string, coefficient double, training_mean double"


def save_models(spark: SparkSession, models: CategoryModels, path: str) -> None:
    """Publish the models as a table that analysts can query, with one row per category and term."""
    rows = []
    for category, model in models.items():
        rows.append((category, INTERCEPT, model.intercept, 1.0))
        rows += [
            (category, term, coef, model.means[term])
            for term, coef in model.coefficients.items()
        ]
    publish_literal(spark, rows, _SCHEMA, path)


def load_models(spark: SparkSession, path: str) -> CategoryModels:
    """Load the most recently published models from ``path``."""
    coefficients = defaultdict(dict)
    means = defaultdict(dict)
    intercepts = {}
    for category, term, coefficient, mean in sorted(
        StoredTable(spark, path).read().collect()
    ):
        if term == INTERCEPT:
            intercepts[category] = coefficient
        else:
            coefficients[category][term], means[category][term] = coefficient, mean
    return {
        category: LinearModel(intercept, coefficients[category], means[category])
        for category, intercept in intercepts.items()
    }


def predict_by_category(models: CategoryModels) -> Column:
    """Return each row's prediction from its category's model, or null if there is no model."""
    predictions = {category: model.fitted() for category, model in models.items()}
    return choose("category", predictions).cast("double")
