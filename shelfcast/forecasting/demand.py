"""Train, evaluate and explain the next-month demand model."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import CATEGORIES, MAPE_TARGET, SALES_KEY
from shelfcast.forecasting.examples import (
    FEATURE_GROUPS,
    FEATURES,
    LABEL,
    predicted_sales,
)
from shelfcast.forecasting.linear import (
    CategoryModels,
    predict_by_category,
    load_models,
    save_models,
)
from shelfcast.forecasting.series import HOLDOUT_START
from shelfcast.functions.arithmetic import percentage_error
from shelfcast.functions.columns import choose, is_true, alias_columns, record
from shelfcast.operators.regression import LinearModel, collect_moments
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored import publish

# Fallback for categories with no training examples: predicts the series' level.
_LEVEL_ONLY_MODEL = LinearModel(intercept=0.0, coefficients={}, means={})


def train_demand_models(examples: DataFrame, path: str, cutoff: date) -> CategoryModels:
    """Fit one model per category on months before ``cutoff``, then save and reload the models."""
    train_examples = examples.where((F.col("month") < cutoff) & F.isnotnull(LABEL))
    models = dict.fromkeys(CATEGORIES, _LEVEL_ONLY_MODEL)
    for (category,), moments in collect_moments(
        train_examples, ["category"], [*FEATURES, LABEL]
    ).items():
        models[category] = moments.fit(LABEL, FEATURES).rounded(decimals=8)
    save_models(examples.sparkSession, models, path)
    return load_models(examples.sparkSession, path)


def predict_demand(examples: DataFrame, models: CategoryModels) -> DataFrame:
    """Return predicted sales, actual sales and the previous-month baseline for each example."""
    predicted = predicted_sales(predict_by_category(models)).alias("predicted")
    return examples.select(*SALES_KEY, "category", "actual", "baseline", predicted)


def score_predictions(predictions: DataFrame) -> DataFrame:
    """Compute model and baseline MAPE per category, and flag whether the model meets the target."""
    scores = predictions.groupBy("category").agg(
        F.count_if(F.col("actual") > 0).alias("scored"),
        F.avg(percentage_error("actual", "predicted")).alias("mape"),
        F.avg(percentage_error("actual", "baseline")).alias("baseline_mape"),
    )
    return scores.withColumns(
        {
            "target_mape": F.lit(MAPE_TARGET),
            "meets_target": is_true(F.col("mape") < MAPE_TARGET),
        }
    )


def run_demand_model(
    examples: DataFrame, output_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save the models, then return their holdout predictions.

    Holdout error metrics are published as ``demand_model_scores``.
    """
    models, holdout = _train_with_holdout(examples, output_dir, holdout_start)
    predictions = predict_demand(holdout, models)
    publish(score_predictions(predictions), f"{output_dir}/demand_model_scores")
    return predictions


def explain_demand_model(
    examples: DataFrame, output_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save the models, then explain each of their holdout predictions."""
    models, holdout = _train_with_holdout(examples, output_dir, holdout_start)
    return explain_predictions(holdout, models)


def explain_predictions(examples: DataFrame, models: CategoryModels) -> DataFrame:
    """Decompose each prediction into ``base_sales`` and one effect per feature group.

    The base is the series' prediction with all features at their means. Effects are multiplicative
    and are converted to sales amounts in proportion to their logarithms, so the base and effects
    sum to the prediction. ``main_effect`` names the group with the largest absolute effect.
    """

    def select_by_category(build_expr: Callable[[LinearModel], Column]) -> Column:
        return choose(
            "category",
            {category: build_expr(model) for category, model in models.items()},
        )

    log_effects = {
        group: select_by_category(partial(LinearModel.contribution, inputs=inputs))
        for group, inputs in FEATURE_GROUPS.items()
    }
    base_sales = predicted_sales(
        select_by_category(lambda model: F.lit(model.fitted_at_means()))
    )
    total = sum(map(F.col, log_effects))
    sales_per_log = F.col("base_sales") * F.coalesce(
        F.try_divide(F.expm1(total), total), F.lit(1)
    )
    largest_effect = F.greatest(
        *(record(size=F.abs(group), name=F.lit(group)) for group in log_effects)
    )
    return examples.withColumns({**log_effects, "base_sales": base_sales}).select(
        *SALES_KEY,
        "category",
        predicted_sales(predict_by_category(models)).alias("predicted"),
        "base_sales",
        *alias_columns(
            {f"{group}_effect": F.col(group) * sales_per_log for group in log_effects}
        ),
        largest_effect["name"].alias("main_effect"),
    )


def _train_with_holdout(
    examples: DataFrame, output_dir: str, holdout_start: date
) -> tuple[CategoryModels, DataFrame]:
    examples = materialize(examples, "demand-examples")
    models = train_demand_models(examples, f"{output_dir}/demand_model", holdout_start)
    return models, examples.where(F.col("month") >= holdout_start)
