"""Predict stockout probability from each series' historical business reports."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.domain import CLOTHING, SALES_KEY
from shelfcast.forecasting.series import HOLDOUT_START
from shelfcast.functions.arithmetic import clip, positive
from shelfcast.functions.columns import flag, alias_columns
from shelfcast.models.features import calendar_features
from shelfcast.models.staging import get_latest_reports
from shelfcast.operators.series import REPORT_SERIES
from shelfcast.sources.pipelines import load_pipeline, publish_pipeline
from shelfcast.sources.scratch import materialize

# Light regularization keeps the coefficients finite under perfect separation.
REGULARIZATION_STRENGTH = 1e-4
# Fallback probability when there is no training data.
DEFAULT_PROBABILITY = 0.5

_OUTPUT_COLUMNS = (*SALES_KEY, "category_code", "had_stockout")


def _build_features() -> dict[str, Column]:
    """Build the model features. None uses the current month's report, and about 0 is neutral."""
    history_window = REPORT_SERIES.earlier()
    outcome = F.when(F.col("had_stockout"), 1).when(~F.col("had_stockout"), -1)
    log_events = F.log1p(F.abs("stockout_events"))
    log_cover = clip(F.log(positive("inventory_value") / positive("total_demand")), 2.0)
    return {
        "track_record": F.sum(outcome).over(history_window)
        / (F.count(outcome).over(history_window) + 4),
        "recent_events": REPORT_SERIES.trailing_mean(log_events, 6),
        "last_events": REPORT_SERIES.previous(log_events),
        "last_cover": REPORT_SERIES.previous(log_cover),
        "usual_cover": F.avg(log_cover).over(history_window),
        "is_holiday_season": calendar_features()["is_holiday_season"],
        "is_clothing": flag(F.col("category_code") == CLOTHING),
    }


def build_stockout_examples(reports_df: DataFrame) -> DataFrame:
    """Build examples from the latest reports that have a label and a previous month's report."""
    features = _build_features()
    has_prior_month = F.add_months(REPORT_SERIES.previous("month"), 1) == F.col("month")
    return (
        get_latest_reports(
            reports_df, ["stockout_events", "inventory_value", "total_demand"]
        )
        .withColumn("had_stockout", F.col("stockout_events") > 0)
        .select(
            *_OUTPUT_COLUMNS,
            *alias_columns(features),
            has_prior_month.alias("follows_a_report")
        )
        .where(F.col("follows_a_report") & F.isnotnull("had_stockout"))
        .drop("follows_a_report")
        .fillna(0, list(features))
    )


def predict_stockouts(
    reports_df: DataFrame, model_path: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save a logistic regression model, then score the holdout set."""
    spark = reports_df.sparkSession
    examples_df = materialize(build_stockout_examples(reports_df), "stockout-examples")
    train_df = examples_df.where(F.col("month") < holdout_start)
    holdout_df = examples_df.where(F.col("month") >= holdout_start)
    if train_df.isEmpty():
        return holdout_df.select(
            *_OUTPUT_COLUMNS, F.lit(DEFAULT_PROBABILITY).alias("probability")
        )

    assembler = VectorAssembler(
        inputCols=examples_df.drop(*_OUTPUT_COLUMNS).columns, outputCol="features"
    )
    # Iteratively reweighted least squares converges in a few passes; gradient descent needs dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION_STRENGTH, predictionCol="probability"
    )
    labeled_df = train_df.withColumn("label", F.col("had_stockout").cast("double"))
    publish_pipeline(
        spark, Pipeline(stages=[assembler, regression]).fit(labeled_df), model_path
    )
    predictions_df = load_pipeline(spark, model_path).transform(holdout_df)
    # Round for reproducibility: the last digits depend on task completion order.
    return predictions_df.select(
        *_OUTPUT_COLUMNS, F.round("probability", 6).alias("probability")
    )
