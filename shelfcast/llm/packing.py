"""Bin-pack tokenized documents into training sequences, splitting only those that don't fit in one.

Items longer than a third of a sequence are paired first, and the rest are placed using best-fit
decreasing. Items of equal length are interchangeable, so the plan is computed from the length
histogram, whose size is independent of the corpus size. Spark ranks the items of each length and
joins them to the plan. The result is equivalent to a single global packing.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.tokenizing import ID_TYPE, TokenizerFile, load_tokenizer
from shelfcast.llm.workers import sanitized_text, text_udf
from shelfcast.sources.literals import create_literal_table
from shelfcast.sources.scratch import materialize


class Placement(NamedTuple):
    """A rank range of same-length items assigned to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    items: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` and split every ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, with ``ids`` encoded as
    little-endian 32-bit integers. A null or empty text yields only ``end_id``. Rows with a null or
    duplicate id are treated as separate documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    bytes_per_id = ID_TYPE.itemsize
    tokenizer_broadcast = spark.sparkContext.broadcast(
        TokenizerFile.read(tokenizer_path)
    )
    end_token = np.array([end_id], ID_TYPE).tobytes()
    chunk_bytes = capacity * bytes_per_id

    def chunk_texts(texts):
        documents = (
            ids + end_token
            for ids in load_tokenizer(tokenizer_broadcast.value).ids(texts).to_pylist()
        )
        return [
            [ids[i : i + chunk_bytes] for i in range(0, len(ids), chunk_bytes)]
            for ids in documents
        ]

    chunks = text_udf(spark, chunk_texts, "array<binary>")(sanitized_text())
    return docs.select(
        "doc_id", F.posexplode_outer(chunks).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / bytes_per_id).cast("long").alias("length"),
        "ids",
    )


def pack_sequences(
    items: DataFrame, capacity: int, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to every item.

    Sequences are numbered from 0 and filled contiguously. ``key`` orders items of equal length,
    with ties broken arbitrarily. Existing ``sequence_id`` and ``offset`` columns are overwritten
    and all others are preserved. Raises ``ValueError`` if any ``length`` is null or outside the
    range 1 to ``capacity``.
    """
    items = materialize(items.drop("sequence_id", "offset"), "items")
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    )
    histogram = dict(items.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} items have no length from 1 to {capacity}")

    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_literal_table(
        items.sparkSession, plan_packing(histogram, capacity), schema
    )
    assignments = (
        _rank_within_length(items, histogram, key)
        .join(F.broadcast(plan), "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .where("nth >= 0 AND nth < items")
    )
    return assignments.selectExpr(
        "item.*",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length`` and chunk start ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("length")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "length",
        F.col("pieces.offset").alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute item placements from a histogram of item lengths.

    Each length creates at most three new runs of identically filled sequences, so the runtime and
    the number of placements are bounded by the capacity, regardless of the item counts.
    """
    planner = _PackingPlanner(histogram, capacity)
    planner.match(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(histogram, reverse=True):
        planner.best_fit(length)
    return planner.placements


class _SequenceRun(NamedTuple):
    """A range of consecutive, identically filled sequences."""

    gap: int
    first: int
    sequences: int


class _PackingPlanner:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._histogram = histogram
        self._left = dict(histogram)
        self._runs: list[_SequenceRun] = []
        self._opened = 0

    def match(self, lengths: list[int]) -> None:
        """Greedily pair the longest remaining item with the longest one that still fits, if any."""
        while lengths:
            longest = lengths[-1]
            candidates = lengths if self._left[longest] > 1 else lengths[:-1]
            feasible = candidates[: bisect_right(candidates, self._capacity - longest)]
            group = [longest, *feasible[-1:]]
            run = self._open(
                min(self._left[length] // group.count(length) for length in group)
            )
            for length in group:
                run = self._fill(run, length, per_sequence=1)
                if not self._left[length]:
                    lengths.remove(length)
            insort(self._runs, run)

    def best_fit(self, length: int) -> None:
        """Place each remaining item of this length in the smallest gap it fits into."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(run.gap // length, remaining)
            num_used = min(run.sequences, remaining // per_sequence)
            if num_used < run.sequences:
                insort(
                    self._runs,
                    _SequenceRun(
                        run.gap, run.first + num_used, run.sequences - num_used
                    ),
                )
            insort(
                self._runs,
                self._fill(run._replace(sequences=num_used), length, per_sequence),
            )

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        rank = self._histogram[length] - self._left[length]
        num_items = run.sequences * per_sequence
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(length, rank, num_items, run.first, per_sequence, offset)
        )
        self._left[length] -= num_items
        return run._replace(gap=run.gap - length * per_sequence)


def _rank_within_length(
    items: DataFrame, histogram: Mapping[int, int], key: Sequence[str]
) -> DataFrame:
    """Return each ``item`` with its ``length`` and zero-based ``rank`` within that length.

    To avoid skew, the n items of each length are hashed into about sqrt(n) buckets. This limits
    window partitions to about sqrt(n) rows, both for the row numbers within a bucket and for the
    running total across buckets.
    """
    bucket_counts = [(length, round(count**0.5)) for length, count in histogram.items()]
    bucket_counts = create_literal_table(
        items.sparkSession, bucket_counts, "length long, lanes long"
    )
    sort_keys = [F.col("item")[name] for name in key]
    bucketed = (
        items.select(F.struct("*").alias("item"), F.col("length").cast("long"))
        .join(F.broadcast(bucket_counts), "length")
        .select("item", "length", F.pmod(F.xxhash64(*sort_keys), "lanes").alias("lane"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .withColumn("start", running_total - F.col("count"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy(*sort_keys))
        - 1
    )
    ranked = bucketed.withColumn("place", local_rank).join(
        bucket_offsets, ["length", "lane"]
    )
    return ranked.select(
        "item", "length", (F.col("start") + F.col("place")).alias("rank")
    )
