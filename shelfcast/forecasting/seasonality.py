"""Compute seasonal profiles and cluster the series that can share a seasonal stock plan."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently
from shelfcast.domain import CATEGORIES, SALES_TEMPLATE, SALES_KEY, SERIES_KEY
from shelfcast.functions.arithmetic import positive
from shelfcast.functions.arrays import array_median
from shelfcast.functions.categories import per_category
from shelfcast.functions.columns import choose
from shelfcast.operators.clustering import MEAN_DECIMALS, KMeansResult, kmeans
from shelfcast.operators.reshape import unpivot_categories
from shelfcast.operators.series import CATEGORY_SERIES, SALES_SERIES
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored import publish_literal

PROFILE_KEY = (*SERIES_KEY, "category")
NUM_SEASONAL_CLUSTERS = 4


def seasonal_profiles(sales: DataFrame) -> DataFrame:
    """Compute twelve seasonal factors summing to 12 per series and category with enough history.

    Sales are detrended by dividing by a centered twelve-month moving average. Each factor is the
    median of those ratios for its month of the year, which makes it robust to unit errors.
    """
    outer_window = SALES_SERIES.months_between(-6, 6)
    inner_window = SALES_SERIES.months_between(-5, 5)

    def detrend(value: Column) -> Column:
        # 2x12 moving average: the two end months count once and the eleven inner months twice.
        centered_mean = (
            F.sum(value).over(outer_window) + F.sum(value).over(inner_window)
        ) / 24
        return F.when(F.count(value).over(outer_window) == 13, value / centered_mean)

    ratios = sales.withColumns(
        per_category(SALES_TEMPLATE, positive, SALES_TEMPLATE)
    ).withColumns(per_category("ratio_{}", detrend, SALES_TEMPLATE))
    medians = (
        unpivot_categories(ratios, SALES_KEY, ratio="ratio_{}")
        .where(F.isnotnull("ratio"))
        .groupBy(*PROFILE_KEY, F.month("month").alias("month_number"))
        .agg(
            F.count("*").alias("ratios"),
            array_median(F.collect_list("ratio")).alias("median"),
        )
    )
    profile_window = CATEGORY_SERIES.whole()
    return (
        medians.withColumn(
            "seasonal_factor", F.col("median") / F.avg("median").over(profile_window)
        )
        .withColumn("months", F.count("*").over(profile_window))
        .where(F.col("months") == 12)
        .select(*PROFILE_KEY, "month_number", "ratios", "seasonal_factor")
    )


def cluster_seasonal_profiles(
    profiles: DataFrame, output_dir: str, num_clusters: int = NUM_SEASONAL_CLUSTERS
) -> DataFrame:
    """Run k-means per category and return each profile's cluster and distance to its centroid.

    The centroids are published as ``seasonal_cluster_profiles``.
    """
    spark = profiles.sparkSession
    # Rounding keeps profiles that differ only by floating-point noise from counting as distinct.
    entry = F.struct(
        "month_number", F.round("seasonal_factor", MEAN_DECIMALS).alias("factor")
    )
    factors = F.sort_array(F.collect_list(entry))["factor"].alias("factors")
    vectors = materialize(profiles.groupBy(*PROFILE_KEY).agg(factors), "profiles")

    def fit_category(category: str) -> KMeansResult | None:
        return kmeans(
            vectors.where(F.col("category") == category), "factors", num_clusters
        )

    fit_results = zip(
        CATEGORIES, map_concurrently(spark, fit_category, CATEGORIES), strict=True
    )
    models = {category: model for category, model in fit_results if model}
    centroid_rows = [
        (category, cluster, month + 1, float(factor))
        for category, model in models.items()
        for (cluster, month), factor in np.ndenumerate(model.means)
    ]
    schema = "category string, cluster int, month_number int, seasonal_factor double"
    publish_literal(
        spark, centroid_rows, schema, f"{output_dir}/seasonal_cluster_profiles"
    )
    cluster = choose(
        "category", {category: model.cluster() for category, model in models.items()}
    )
    distance = choose(
        "category", {category: model.distance() for category, model in models.items()}
    )
    return vectors.select(
        *PROFILE_KEY,
        cluster.cast("int").alias("cluster"),
        distance.cast("double").alias("distance"),
    )
