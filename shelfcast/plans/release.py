"""A quality-gated refresh that runs all data tests, with configurable blocking test families."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import first_match
from shelfcast.history.retail_mart import get_mart_history
from shelfcast.models.catalog import Catalog, mark_marts_current
from shelfcast.plans.model_run import build_models
from shelfcast.plans.refresh import load_feeds
from shelfcast.plans.steps import StepLog
from shelfcast.quality.families import COLUMN_FAMILY, FAMILIES, count_test_failures
from shelfcast.quality.rules import FAIL, PASS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored import publish

WARN = "warn"


@dataclass(frozen=True)
class Release:
    """Published tables and marts with their test failure counts, pending the quality gate."""

    models: Catalog
    failures: DataFrame
    run_time: datetime

    @classmethod
    def prepare(
        cls, spark: SparkSession, data_dir: str, output_dir: str, run_time: datetime
    ) -> Self:
        """Load the feeds and publish the marts, skipping completed steps, then run all tests."""
        step_log = StepLog.of_run(spark, output_dir, "models", run_time)
        loaded_catalog = load_feeds(Catalog(spark, data_dir), output_dir, run_time)
        models = build_models(loaded_catalog, output_dir, step_log)
        step_log.run("serve", lambda: mark_marts_current(spark, output_dir))
        return cls(
            models, materialize(count_test_failures(models), "failures"), run_time
        )

    def decide(
        self, output_dir: str, blocking_families: Collection[str] = ()
    ) -> DataFrame:
        """Write each test's status to ``output_dir`` and snapshot the retail mart if none fails.

        Violations in column tests and ``blocking_families`` fail; all others only warn.
        ``snapshot_rows`` is the number of versions that the run added to the history table in
        ``output_dir``, or 0 if the snapshot was blocked.
        """
        if unknown_families := set(blocking_families).difference(FAMILIES):
            raise ValueError(f"no such families of tests: {sorted(unknown_families)}")
        is_blocking = F.col("family").isin(COLUMN_FAMILY, *blocking_families)
        status = first_match(
            {PASS: F.col("failures") == 0, FAIL: is_blocking}, default=WARN
        )
        results_df = publish(
            self.failures.withColumn("status", status), f"{output_dir}/release_tests"
        )

        snapshot_row_count = 0
        if results_df.where(F.col("status") == FAIL).isEmpty():
            history = get_mart_history(self.models.spark, output_dir)
            history.record(self.models["retail_mart"], self.run_time)
            snapshot_row_count = history.opened_at(self.run_time).count()
        return results_df.withColumn(
            "snapshot_rows", F.lit(snapshot_row_count).cast("long")
        )


def run_gated_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_time: datetime,
    blocking_families: Collection[str] = (),
) -> DataFrame:
    """Prepare a release and apply the quality gate. A blocked run keeps its tables and marts."""
    return Release.prepare(spark, data_dir, output_dir, run_time).decide(
        output_dir, blocking_families
    )
