"""Deterministic fixed-size sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of salt buckets each stratum is spread across in the first sampling stage.
NUM_SALT_BUCKETS = 256


def sample_by_hash(
    rows: DataFrame,
    strata: Sequence[str],
    row_key: Sequence[str],
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample ``size`` rows from each stratum, or all of its rows if it has fewer.

    The rows with the smallest ``row_key`` hashes are selected, so the sample doesn't depend on row
    order or partitioning. A salted first stage avoids sending a large stratum to a single task.
    """
    row_hash = F.xxhash64(F.lit(seed), *row_key)

    def sample_per_group(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(row_hash, *row_key)
        )
        return (
            df.withColumn("_place", row_number)
            .where(F.col("_place") <= size)
            .drop("_place")
        )

    salted_df = rows.withColumn("_lane", F.spark_partition_id() % NUM_SALT_BUCKETS)
    return sample_per_group(
        sample_per_group(salted_df, *strata, "_lane"), *strata
    ).drop("_lane")


def stratified_sample(
    rows: DataFrame,
    strata: Sequence[str],
    row_key: Sequence[str],
    size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample each stratum, adding its row count (``stratum_rows``) and the sampling ``weight``."""
    sample_df = sample_by_hash(rows, strata, row_key, size, seed)
    stratum_counts_df = rows.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return sample_df.join(stratum_counts_df, list(strata)).select(
        *rows.columns, "stratum_rows", weight.alias("weight")
    )
