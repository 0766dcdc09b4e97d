"""Build the models, test them, and snapshot the retail mart only if every test passes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently
from shelfcast.history.retail_mart import get_mart_history
from shelfcast.models.catalog import MARTS, MODELS, Catalog
from shelfcast.models.marts import publish_mart
from shelfcast.operators.reshape import union_all
from shelfcast.operators.versions import as_open_versions
from shelfcast.plans.steps import StepLog
from shelfcast.quality.column_tests import ColumnTest, run_column_tests
from shelfcast.quality.rules import FAIL
from shelfcast.sources.stored import StoredTable, publish


@dataclass(frozen=True)
class ModelRun:
    """The result of a model run.

    ``models`` reads the marts from storage. ``snapshot`` holds the versions that the run added to
    the history table, and is empty unless the run ``passed``.
    """

    models: Catalog
    failed_tests: DataFrame
    passed: bool
    snapshot: DataFrame

    def summary(self) -> DataFrame:
        """Return each step's status and row count; the tests step counts failed tests."""
        steps = [(name, "done", self.models[name]) for name in MODELS]
        steps.append(("tests", "done" if self.passed else "failed", self.failed_tests))
        steps.append(("snapshot", "done" if self.passed else "skipped", self.snapshot))
        return union_all(
            df.agg(F.lit(step), F.lit(status), F.count("*")).toDF(
                "step", "status", "row_count"
            )
            for step, status, df in steps
        )


def run_models(
    sources: Catalog, output_dir: str, run_time: datetime, tests: Sequence[ColumnTest]
) -> ModelRun:
    """Publish the marts and test results, then snapshot the retail mart if no test fails.

    Each model is also registered as a temporary view of the same name. Test failures don't roll
    back the marts. Restarting with the same ``run_time`` skips completed steps.
    """
    spark = sources.spark
    step_log = StepLog.of_run(spark, output_dir, "models", run_time)
    models = build_models(sources, output_dir, step_log)

    results_path = f"{output_dir}/test_results"
    step_log.run(
        "tests", lambda: publish(run_column_tests(models, tests), results_path)
    )
    failed_tests_df = (
        StoredTable(spark, results_path).read().where(F.col("status") == FAIL)
    )
    if not failed_tests_df.isEmpty():
        empty_snapshot_df = as_open_versions(models["retail_mart"].limit(0), run_time)
        return ModelRun(
            models, failed_tests_df, passed=False, snapshot=empty_snapshot_df
        )

    history = get_mart_history(spark, output_dir)
    step_log.run("snapshot", lambda: history.record(models["retail_mart"], run_time))
    return ModelRun(
        models, failed_tests_df, passed=True, snapshot=history.opened_at(run_time)
    )


def build_models(sources: Catalog, output_dir: str, step_log: StepLog) -> Catalog:
    """Publish the marts, register all models as views, and return a catalog backed by the marts."""

    def materialize_mart(name: str) -> tuple[str, DataFrame]:
        path = f"{output_dir}/{name}"
        step_log.run(name, lambda: publish_mart(sources[name], path))
        return name, StoredTable(sources.spark, path).read()

    models = sources.replacing(
        dict(map_concurrently(sources.spark, materialize_mart, MARTS))
    )
    models.create_views(MODELS)
    return models
