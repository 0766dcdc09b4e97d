"""Cluster near-duplicate documents using DartMinHash LSH and exact similarity verification.

1. Sketch every text. Link texts with identical shingles and keep one representative.
2. Bucket texts by LSH band. Merge overlapping buckets into neighborhoods, so that each text is
   shuffled roughly once rather than once per band.
3. Compute exact similarities within each neighborhood in one task, emitting at most one edge
   per text.
4. Split neighborhoods that are too large for one task into blocks and compare those instead.
5. Take the connected components of all edges as the clusters.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelfcast.concurrency import run_concurrently
from shelfcast.llm.components import connected_components
from shelfcast.llm.dart_minhash import compute_band_keys, compute_signatures
from shelfcast.llm.intermediates import IntermediateStore
from shelfcast.llm.joins import BloomFilter, bloom_filter_join, skew_join_aggregate
from shelfcast.llm.shingles import build_shingle_bags, compute_pairwise_jaccard
from shelfcast.llm.workers import map_texts, sanitized_text, text_udf
from shelfcast.sources.scratch import materialize

_SKETCH_SCHEMA = "struct<content: binary, weight: long, buckets: array<long>>"
_SKETCH_BATCH_SIZE = 256
# Fixed overhead per text, in shingles. This also bounds the number of texts in a block.
_TEXT_WEIGHT = 1000


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and LSH settings for near-duplicate matching.

    Texts are compared by the weighted Jaccard similarity of their shingle counts, using lowercased,
    whitespace-delimited words. With the defaults, a pair at the threshold shares no band with
    probability 0.00006. ``block_weight``, the number of shingles per block, only affects task size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    block_weight: int = 500_000


def cluster_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text), returning ``class_id`` and ``class_size`` per ``doc_id``.

    A cluster is a connected component of matching documents, identified by its smallest id. Texts
    that are null or have no words form one cluster. Rows that share an id are treated as one
    document that can match on any of their texts; each row counts towards ``class_size``. Rows with
    a null id and all other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sketch_udf = text_udf(
        spark, partial(_compute_sketches, matching), _SKETCH_SCHEMA, _SKETCH_BATCH_SIZE
    )
    sketches = texts.select("doc_id", sketch_udf(sanitized_text()).alias("sketch"))
    sketches = materialize(sketches.select("doc_id", "sketch.*"), "sketches")
    intermediates = IntermediateStore(sketches)

    canonical_ids = sketches.groupBy("content").agg(F.min("doc_id").alias("root"))
    exact_matches = skew_join_aggregate(sketches, canonical_ids, "content")
    distinct_sketches = sketches.groupBy("content", "weight", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = _build_neighborhoods(distinct_sketches, intermediates)
    members = intermediates.store(_with_block_count(members, matching), "neighborhoods")
    members = bloom_filter_join(texts, members, "doc_id").withColumn(
        "text", sanitized_text()
    )
    members = intermediates.store(members.distinct(), "candidates")

    single_block_edges, multi_block_edges = run_concurrently(
        spark,
        lambda: intermediates.store(
            _link_within_blocks(members.where("blocks = 1"), matching), "links"
        ),
        lambda: _link_large_neighborhoods(
            members.where("blocks > 1").drop("blocks"), matching, intermediates
        ),
    )
    exact_edges = exact_matches.select(F.col("doc_id").alias("node"), "root")
    roots = connected_components(
        exact_edges.union(single_block_edges).union(multi_block_edges), intermediates
    )

    clusters = _with_class_id(sketches.groupBy("doc_id").count(), roots)
    cluster_sizes = clusters.groupBy("class_id").agg(F.sum("count").alias("class_size"))
    result = skew_join_aggregate(clusters, cluster_sizes, "class_id").coalesce(
        intermediates.tasks
    )
    return result.select("doc_id", "class_id", "class_size")


def without_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unmodified row with the smallest id in each cluster.

    If several rows share that id, the longest text is kept. Ties are broken by row hash, so the
    result is independent of row order and task retries. Rows with a null id are always kept.
    """
    clusters = cluster_near_duplicates(docs, matching)
    duplicates = materialize(clusters.where("class_size > 1"), "classes")
    bloom_filter = BloomFilter(docs.where(F.isnotnull("doc_id")), duplicates, "doc_id")
    canonical_docs = bloom_filter.passed().join(
        duplicates.where("doc_id != class_id"), "doc_id", "left_anti"
    )
    deduplicated = bloom_filter.rejected().unionByName(
        _keep_longest_per_id(canonical_docs)
    )
    return deduplicated.unionByName(docs.where(F.isnull("doc_id")))


def _keep_longest_per_id(docs: DataFrame) -> DataFrame:
    row = F.struct("*")
    longest_row = F.max_by(row, F.struct(F.length("text"), F.xxhash64(F.to_json(row))))
    return docs.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")


def _compute_sketches(matching: MatchConfig, texts: pa.Array) -> pa.StructArray:
    bags = build_shingle_bags(texts, matching.shingle_words)
    content_hashes = [
        xxh3_128_digest(
            bags.elements[start:stop].tobytes() + bags.weights[start:stop].tobytes()
        )
        for start, stop in pairwise(bags.offsets())
    ]
    band_keys = compute_band_keys(
        compute_signatures(bags, matching.bands * matching.band_size), matching.bands
    )
    buckets = pa.FixedSizeListArray.from_arrays(band_keys.ravel(), matching.bands)
    columns = [content_hashes, bags.totals().astype(np.int64), buckets]
    return pa.StructArray.from_arrays(columns, ["content", "weight", "buckets"])


def _build_neighborhoods(
    sketches: DataFrame, intermediates: IntermediateStore
) -> DataFrame:
    """Return ``hub``, ``doc_id`` and ``weight`` rows such that all texts in a bucket share a hub.

    A bucket's hub is the smallest id that shares any bucket with one of its texts. Stopping after
    one hop prevents chains of random collisions from merging into one huge neighborhood.
    """
    entries = sketches.select("doc_id", "weight", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("low"), F.count("*").alias("n")
    )
    shared_buckets = intermediates.store(buckets.where("n > 1").drop("n"), "buckets")
    entries = intermediates.store(
        bloom_filter_join(entries, shared_buckets, "bucket"), "collisions"
    )
    min_neighbors = entries.groupBy("doc_id").agg(F.min("low").alias("lowest"))
    hubs = (
        entries.join(min_neighbors, "doc_id")
        .groupBy("bucket")
        .agg(F.min("lowest").alias("hub"))
    )
    return (
        skew_join_aggregate(entries, hubs, "bucket")
        .select("hub", "doc_id", "weight")
        .distinct()
    )


def _link_within_blocks(
    members: DataFrame, matching: MatchConfig, *block_keys: str
) -> DataFrame:
    """Compare all pairs per hub and block, linking each member to its component's smallest id."""
    id_type = members.schema["doc_id"].dataType.simpleString()

    def build_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        bags = build_shingle_bags(
            group["text"].combine_chunks(), matching.shingle_words
        )
        roots = _label_connected_components(
            compute_pairwise_jaccard(bags) >= matching.threshold
        )
        edges = pa.table({"node": group["doc_id"], "root": group["doc_id"].take(roots)})
        return edges.filter(roots != np.arange(len(roots)))

    partitioned = members.select("hub", *block_keys, "doc_id", "text").repartition(
        "hub", *block_keys
    )
    return partitioned.groupBy("hub", *block_keys).applyInArrow(
        build_edges, f"node {id_type}, root {id_type}"
    )


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _link_large_neighborhoods(
    members: DataFrame, matching: MatchConfig, intermediates: IntermediateStore
) -> DataFrame:
    """Return edges giving the same components as an all-pairs comparison of each neighborhood.

    Large neighborhoods mostly contain texts that share a passage, which a similarity upper bound
    prunes, or near duplicates of one text, which two independent rounds of hash partitioning into
    blocks connect. Both steps take linear work. Only texts still outside their neighborhood's
    largest cluster must then be compared against every block.
    """
    members = intermediates.store(
        _filter_match_candidates(members, matching), "partners"
    )
    members = intermediates.store(_with_block_count(members, matching), "crowds")
    assignments = members.withColumn("deal", F.explode(F.array(F.lit(0), F.lit(1))))
    assignments = assignments.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "deal"), "blocks")
    )
    block_edges = _link_within_blocks(
        assignments.where("deal < blocks"), matching, "deal", "block"
    )
    roots = connected_components(block_edges, intermediates)
    unresolved = _with_class_id(members.where("blocks > 1"), roots)
    return roots.union(
        _link_within_blocks(
            _explode_block_pairs(unresolved, matching), matching, "low", "high"
        )
    )


def _filter_match_candidates(members: DataFrame, matching: MatchConfig) -> DataFrame:
    """Drop members with too many unshared shingles to reach the similarity threshold."""

    def explode_shingles(texts: pa.Array, batch: pa.RecordBatch) -> dict:
        bags = build_shingle_bags(texts, matching.shingle_words)
        keys = {name: batch[name].take(bags.owners) for name in ("hub", "doc_id")}
        return keys | {"shingle": bags.elements.view(np.int64), "weight": bags.weights}

    id_type = members.schema["doc_id"].dataType.simpleString()
    unshared_totals = (
        map_texts(
            members,
            explode_shingles,
            f"hub {id_type}, doc_id {id_type}, shingle long, weight long",
        )
        .groupBy("hub", "shingle")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.sum("weight").alias("own"),
        )
        .where("n = 1")
        .groupBy("hub", "doc_id")
        .agg(F.sum("own").alias("own"))
    )
    min_weights = members.groupBy("hub").agg(F.min("weight").alias("lightest"))
    unshared_weight = F.coalesce("own", F.lit(0))
    shared_weight = F.col("weight") - unshared_weight
    max_similarity = shared_weight / (
        unshared_weight + F.greatest(shared_weight, "lightest")
    )
    joined = skew_join_aggregate(
        members.join(unshared_totals, ["hub", "doc_id"], "left"), min_weights, "hub"
    )
    return joined.where(max_similarity >= matching.threshold).select(*members.columns)


def _explode_block_pairs(members: DataFrame, matching: MatchConfig) -> DataFrame:
    """Replicate each member for every block pair (``low``, ``high``) it must be compared in.

    A hub's largest cluster is assigned to its last blocks, which need no comparison to each other.
    """
    cluster_loads = members.groupBy("hub", "class_id").agg(_total_load().alias("load"))
    hubs = cluster_loads.groupBy("hub").agg(
        F.max(F.struct("load", "class_id"))["class_id"].alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / matching.block_weight).alias("outer"),
        F.ceil(F.max("load") / matching.block_weight).alias("inner"),
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    id_hash = F.xxhash64("doc_id")
    in_largest = F.col("class_id") == F.col("largest")
    block = F.when(in_largest, num_outer + F.pmod(id_hash, num_inner)).otherwise(
        F.pmod(id_hash, num_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        skew_join_aggregate(members, hubs.where(num_outer > 0), "hub")
        .withColumns({"block": block, "other": F.explode(paired_blocks)})
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _with_block_count(members: DataFrame, matching: MatchConfig) -> DataFrame:
    """Add the number of ``blocks`` that each member's neighborhood needs."""
    block_counts = members.groupBy("hub").agg(
        F.ceil(_total_load() / matching.block_weight).alias("blocks")
    )
    return skew_join_aggregate(members, block_counts, "hub")


def _total_load() -> Column:
    return F.sum(F.col("weight") + _TEXT_WEIGHT)


def _with_class_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("root", "doc_id")).drop("root")
