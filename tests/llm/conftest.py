"""Fixtures for corpus operator tests: small DataFrames, task metrics and physical plans."""

from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from shelfcast.sources.literals import create_literal_table


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows, using the document schema by default."""
    return lambda rows, schema="doc_id long, text string": create_literal_table(
        spark, rows, schema
    )


@pytest.fixture
def work_of(spark):
    """Return a context manager that captures the ``tasks`` and ``shuffled_bytes`` metrics."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_totals() -> tuple[int, int]:
        jvm_context.listenerBus().waitUntilEmpty()
        executor = jvm_context.statusStore().executorSummary("driver")
        return executor.totalTasks(), executor.totalShuffleWrite()

    @contextmanager
    def capture_metrics():
        stats, before = SimpleNamespace(), get_totals()
        yield stats
        stats.tasks, stats.shuffled_bytes = (
            end - start for end, start in zip(get_totals(), before)
        )

    return capture_metrics


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain
