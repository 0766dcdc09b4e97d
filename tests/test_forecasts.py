"""Test models without a unique solution for holdout accuracy, data leakage and determinism."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.domain import SALES_KEY
from shelfcast.forecasting import queries
from shelfcast.forecasting.outlook import forecast_demand_outlook
from shelfcast.forecasting.seasonality import cluster_seasonal_profiles
from shelfcast.forecasting.stockouts import predict_stockouts
from shelfcast.models.catalog import Catalog
from shelfcast.sources.stored import StoredTable
from tests.compare import assert_same_rows, run_sql, to_pandas
from tests.tables import column, series

KEY = [*SALES_KEY, "category"]
SERIES_KEY = ["retailer_id", "state", "category"]
MARCH = date(2024, 3, 1)


def perturb_values_from(rows, start: date, columns):
    """Perturb ``columns`` for months on or after ``start`` and repartition the result."""
    should_perturb = F.col("month") >= start
    perturbed = {
        name: F.when(should_perturb, F.col(name) * 3 + 1).otherwise(F.col(name))
        for name in columns
    }
    return rows.withColumns(perturbed).repartition(5)


def median_relative_error(rows, forecast_col: str) -> float:
    return np.median(np.abs(rows.actual - rows[forecast_col]) / rows.actual)


def test_demand_outlook_accuracy_and_prediction_intervals(spark, sample_dir):
    result_pdf = to_pandas(queries.demand_outlook(spark, sample_dir))
    assert set(result_pdf.category) == {"445", "448"}
    for _, rows in result_pdf.query("actual > 0").groupby("category"):
        assert median_relative_error(rows, "forecast") < 0.1
        assert rows.actual.between(rows["lower"], rows["upper"]).mean() >= 0.9
        assert np.median((rows["upper"] - rows["lower"]) / rows.actual) < 0.8
        widths = rows.assign(width=(rows["upper"] / rows["lower"]).round(6))
        assert widths.groupby("month").width.nunique().min() > 1
        assert widths.groupby(SERIES_KEY).width.nunique().max() == 12


def test_stockout_classifier_auc_and_calibration(spark, sample_dir):
    result_pdf = to_pandas(queries.stockout_classifier(spark, sample_dir))
    positive_scores = result_pdf.probability[result_pdf.had_stockout].to_numpy()
    negative_scores = result_pdf.probability[~result_pdf.had_stockout].to_numpy()
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7
    assert abs(result_pdf.probability.mean() - result_pdf.had_stockout.mean()) < 0.1


def test_stockout_model_has_no_leakage_from_current_or_future_months(
    spark, sample_dir, output_dir
):
    def predict_through_march(reports_df):
        predictions_df = predict_stockouts(reports_df, output_dir)
        return predictions_df.where(F.col("month") <= MARCH).drop("had_stockout")

    reports_df = Catalog(spark, sample_dir)["business_performance"]
    measures = [
        "stockout_events",
        "inventory_value",
        "total_demand",
        "lost_sales_value",
    ]
    perturbed_df = perturb_values_from(reports_df, MARCH, measures)
    assert_same_rows(
        predict_through_march(perturbed_df),
        predict_through_march(reports_df),
        tolerance=0,
    )


def test_stockout_model_handles_single_class_labels(spark, awkward_dir, output_dir):
    reports_df = Catalog(spark, awkward_dir)["business_performance"]
    no_stockouts_df = reports_df.withColumn("stockout_events", F.lit(0))
    result_pdf = to_pandas(predict_stockouts(no_stockouts_df, output_dir))
    assert len(result_pdf) and result_pdf.probability.between(0, 0.01).all()


def test_seasonal_clusters_are_converged_compact_and_deterministic(
    spark, sample_dir, output_dir
):
    clusters_df = queries.seasonal_clusters(spark, sample_dir, output_dir)
    stored_pdf = to_pandas(
        StoredTable(spark, f"{output_dir}/seasonal_cluster_profiles").read()
    )
    profiles_pdf = to_pandas(run_sql("seasonal_profiles", sample_dir))
    vectors = profiles_pdf.pivot(
        index=SERIES_KEY, columns="month_number", values="seasonal_factor"
    )
    result_pdf = to_pandas(clusters_df).set_index(SERIES_KEY).sort_index()
    assert result_pdf.index.equals(vectors.index)
    for category, rows in result_pdf.groupby("category"):
        points = vectors.loc[rows.index].to_numpy()
        centroids = np.array(
            [points[rows.cluster == cluster_id].mean(axis=0) for cluster_id in range(4)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(rows)), rows.cluster]
        np.testing.assert_allclose(rows.distance, assigned_distances, atol=1e-9)
        assert (distances.argmin(axis=1) == rows.cluster).mean() >= 0.99
        assert (rows.distance**2).sum() <= 0.5 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()
        factors = stored_pdf[stored_pdf.category == category].sort_values(
            ["cluster", "month_number"]
        )
        np.testing.assert_allclose(factors.seasonal_factor, centroids.ravel())

    repartitioned_df = queries.seasonal_profiles(spark, sample_dir).repartition(5)
    assert_same_rows(
        cluster_seasonal_profiles(repartitioned_df, output_dir),
        clusters_df,
        tolerance=0,
    )
