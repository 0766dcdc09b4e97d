"""Test schema enforcement, stored tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.sources.files import Folder
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.literals import create_literal_table
from shelfcast.sources.schemas import MACRO_PAYLOADS
from shelfcast.sources.scratch import materialize, get_scratch_root
from shelfcast.sources.stored import StoredTable


def ids(rows) -> list[int]:
    return sorted(row.id for row in rows.collect())


def test_conform_casts_types_and_rejects_nulls_in_required_columns(spark):
    schema = "body string, payload_id int, fetched_at string, extra int"
    df = create_literal_table(
        spark, [(None, 1, "2025-01-01", 0), ("{}", None, "2025-01-01", 0)], schema
    )
    conformed_df = MACRO_PAYLOADS.conform(df.where("payload_id = 1"))
    assert conformed_df.schema.simpleString() == MACRO_PAYLOADS.schema.simpleString()
    assert conformed_df.first().body is None
    with pytest.raises(Exception, match="macro_payloads.payload_id must not be null"):
        MACRO_PAYLOADS.conform(df).collect()


def test_reading_missing_table_raises(spark, output_dir):
    table = StoredTable(spark, output_dir)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_overwrite_preserves_previous_version(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.overwrite(spark.range(3))
    failing_expr = F.when(F.col("id") == 99, F.raise_error("lost")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(spark.range(100).select(failing_expr.alias("id")))
    assert ids(table.read()) == [0, 1, 2]
    assert table.superseded_folders() == []

    table.overwrite(spark.range(1))
    assert ids(table.read()) == [0]
    assert len(table.superseded_folders()) == 2


def test_self_overwrite_preserves_snapshot_isolation(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.overwrite(spark.range(2))
    snapshot_df = table.read()
    for version in range(2, 7):
        table.overwrite(table.read().withColumn("id", F.col("id") + 1))
        assert table.version() == version
    assert ids(table.read()) == [5, 6]
    assert ids(snapshot_df) == [0, 1]


def test_partitions_are_read_replaced_and_truncated_independently(spark, output_dir):
    table = StoredTable(spark, output_dir, partition_by=F.col("id") % 3)
    assert table.append(spark.range(6)) == ["0", "1", "2"]
    table.replace_partitions(spark.range(9, 10), [0, 1])
    assert ids(table.read()) == [2, 5, 9]
    assert ids(table.read([2])) == [2, 5]
    assert ids(table.read([1])) == []
    assert table.superseded_folders() == []


def test_control_file_cannot_be_overwritten(spark, output_dir):
    folder = Folder(spark, output_dir)
    folder.create_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "première"


@pytest.mark.parametrize("compact_after", [1, 2, 100])
@pytest.mark.parametrize("order, winner", [((), "late"), (("stamp",), "newest")])
def test_keyed_table_deduplicates_by_key(
    spark, output_dir, order, winner, compact_after
):
    def make_df(*rows):
        return create_literal_table(spark, rows, "id int, stamp int, value string")

    table = KeyedTable(spark, output_dir, ["id"], order, compact_after)
    table.create_if_missing(make_df((1, None, "first"), (2, None, "kept")))
    table.upsert(make_df((1, 9, "newest")))
    table.upsert(make_df((3, 1, "added")))
    table.upsert(make_df((1, 5, "late")))
    assert [row.value for row in sorted(table.read().collect())] == [
        winner,
        "kept",
        "added",
    ]


def test_upsert_writes_only_incoming_rows(spark, output_dir):
    table = KeyedTable(spark, output_dir, ["id"])
    table.create_if_missing(spark.range(1000))
    existing_files = set(Path(output_dir).rglob("*.parquet"))
    table.upsert(spark.range(2))
    new_files = set(Path(output_dir).rglob("*.parquet")) - existing_files
    assert ids(spark.read.parquet(*map(str, new_files))) == [0, 1]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert ids(materialized_df) == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
