"""Test snapshot and source history versioning across multiple runs."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from shelfcast.history.snapshots import SnapshotHistory
from shelfcast.history.sources import SourceHistory
from shelfcast.ingest.load import FEEDS
from shelfcast.ingest.macro import MACRO_FEED
from shelfcast.models.catalog import Catalog
from shelfcast.sources.literals import create_literal_table
from tests.compare import assert_matches_sql

FIRST, SECOND, THIRD = (datetime(2025, month_number, 6) for month_number in (1, 2, 3))


def snapshot(history, spark, run_time, **values):
    history.record(
        create_literal_table(spark, values.items(), "key string, value double"),
        run_time,
    )


def collect_versions(rows) -> list[tuple]:
    sorted_df = rows.orderBy("key", "valid_from").select(
        "key", "value", "valid_from", "valid_to"
    )
    return [tuple(row) for row in sorted_df.collect()]


def test_snapshot_creates_one_version_per_row_per_run(spark, output_dir):
    history = SnapshotHistory(spark, output_dir, ["key"])
    snapshot(history, spark, FIRST, gone=1.0, same=2.0)
    for run_time in (SECOND, SECOND, THIRD, SECOND):
        snapshot(history, spark, run_time, same=2.0)
    assert collect_versions(history.read()) == [
        ("gone", 1.0, FIRST, None),
        ("same", 2.0, FIRST, SECOND),
        ("same", 2.0, SECOND, THIRD),
        ("same", 2.0, THIRD, None),
    ]
    assert [row[2] for row in collect_versions(history.current())] == [FIRST, THIRD]
    assert [row[2] for row in collect_versions(history.as_of(SECOND))] == [
        FIRST,
        SECOND,
    ]


def test_changes_only_mode_versions_changes_above_tolerance(spark, output_dir):
    history = SnapshotHistory(spark, output_dir, ["key"], changes_only=True)
    snapshot(history, spark, FIRST, emptied=0.0, moved=1.0, noise=1.0, null=None)
    for run_time in (SECOND, THIRD):
        snapshot(
            history,
            spark,
            run_time,
            emptied=None,
            moved=1 + 1e-11,
            noise=1 + 1e-13,
            null=None,
        )
    assert collect_versions(history.read()) == [
        ("emptied", 0.0, FIRST, SECOND),
        ("emptied", None, SECOND, None),
        ("moved", 1.0, FIRST, SECOND),
        ("moved", 1 + 1e-11, SECOND, None),
        ("noise", 1.0, FIRST, None),
        ("null", None, FIRST, None),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_late_and_duplicate_payloads_produce_same_history(
    spark, awkward_dir, output_dir, feed
):
    catalog = Catalog(spark, awkward_dir)
    payloads_df = catalog[feed.payloads.name]
    initial_df = None if feed is MACRO_FEED else catalog[feed.target.name]
    payload_id = F.col("payload_id")
    for batch_filter in (payload_id >= 20, payload_id == 3, payload_id < 25):
        history = SourceHistory(spark, feed, output_dir)
        history.record(payloads_df.where(batch_filter), initial_df)
    assert_matches_sql(history.read(), f"{feed.name}_history", awkward_dir)


def test_next_run_recovers_from_partial_failure(
    spark, awkward_dir, output_dir, monkeypatch
):
    payloads_df = Catalog(spark, awkward_dir)["macro_payloads"]
    history = SourceHistory(spark, MACRO_FEED, output_dir)
    history.record(payloads_df.where("payload_id < 10"))
    count_before = history.read().count()

    with monkeypatch.context() as patch:
        patch.setattr(
            "shelfcast.history.sources.number_versions", Mock(side_effect=OSError)
        )
        with pytest.raises(OSError):
            history.record(payloads_df.where("payload_id >= 10"))
    assert history.read().count() == count_before

    history.record(payloads_df.limit(0))
    assert_matches_sql(history.read(), "macro_history", awkward_dir)
