"""Test the join, connected-component and batching helpers shared by the operators."""

import random

import pytest

from shelfcast.llm.arrays import to_byte_buffers
from shelfcast.llm.components import connected_components
from shelfcast.llm.intermediates import IntermediateStore, repartition_report
from shelfcast.llm.joins import BloomFilter, skew_join_aggregate
from shelfcast.llm.workers import SLICE_BYTES, sanitized_text, text_udf


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(50_000).selectExpr("id", "1 AS slot", "2 AS bits")
    build_df = spark.range(0, 50_000, 100).selectExpr("int(id) AS id")
    bloom_filter = BloomFilter(probe_df, build_df, "id")
    passed_ids = {row.id for row in bloom_filter.passed().collect()}
    assert passed_ids >= set(range(0, 50_000, 100)) and len(passed_ids) < 520
    assert bloom_filter.rejected().count() == 50_000 - len(passed_ids)


def test_join_with_aggregate_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(name, value)
    skewed_df = session.range(0, 20_000, 1, 8).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    joined = skew_join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined.collect()) == 20_000
    assert "skew=true" in plan_of(joined)


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_of_chain_star_and_self_loops(table, shuffled):
    chain = random.Random(1).sample(range(40), 40) if shuffled else list(range(40))
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    edges = table(edges * 2, "node long, root long")
    roots = connected_components(edges, IntermediateStore(edges)).collect()
    star = [*range(101, 150), 200]
    assert sorted(roots) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in star
    ]


def test_text_udf_limits_batch_size_without_splitting_texts(spark, table):
    lengths = [0, SLICE_BYTES // 2, SLICE_BYTES // 2, 1, 2 * SLICE_BYTES, 0]
    docs = table(enumerate("x" * length for length in lengths))
    batch_bytes_udf = text_udf(
        spark, lambda batch: [len(to_byte_buffers(batch)[0])] * len(batch), "long"
    )
    result = (
        docs.coalesce(1).select("doc_id", batch_bytes_udf(sanitized_text())).collect()
    )
    assert [size for _, size in sorted(result)] == [SLICE_BYTES] * 3 + [
        1,
        2 * SLICE_BYTES,
        0,
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert docs.select(sanitized_text()).first().text == "a\ufffdb"


def test_small_report_keeps_all_rows_in_at_most_one_partition_per_core(spark):
    report = spark.range(0, 1000, 1, 100)
    repartitioned = repartition_report(report, report)
    assert sorted(repartitioned.collect()) == report.collect()
    num_partitions = repartitioned.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions <= spark.sparkContext.defaultParallelism
