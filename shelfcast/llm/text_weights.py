"""Average an arbitrarily large weight table over the stems, words and bigrams of each text."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.buckets import EntrySchema, bucket_count, sum_by
from shelfcast.llm.intermediates import Workspace
from shelfcast.llm.vocabulary import build_word_sequence
from shelfcast.llm.workers import map_texts, narrow_batches, text_udf

# Weights are stored in fixed point (multiples of 1 / _SCALE), so sums don't depend on row order.
_SCALE = 1 << 24
# Parquet v2 delta-encodes integers, which is compact for sorted keys.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}
# Spark reads thousands of rows per batch, so only the row group size bounds a batch of long arrays.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Row kinds within a bucket, in read order: weights, occurrence counts of non-broadcast keys, and
# per-text totals (the sum of broadcast weights and the word count).
_WEIGHTS, _USES, _TOTALS = range(3)
_KEY_WEIGHTS = EntrySchema(key=np.int64, weight=np.int32)
_KEY_USES = EntrySchema(digest=np.int64, key=np.int64, uses=np.int32)
_SUMS = EntrySchema(digest=np.int64, total=np.int64, words=np.int64)
_TEXT_ROW_SCHEMA = f"{_KEY_USES.schema}, total binary, words binary, kind int"


class TextWeights:
    """Stores ``parts`` (key, uses, weight) and broadcasts up to ``max_common`` most frequent rows.

    Broadcasting keeps hot keys out of the shuffle join and does not affect the results.
    The weights are bucketed for that join once and reused for every set of texts.
    """

    def __init__(
        self, parts: Iterable[DataFrame], workspace: Workspace, max_common: int
    ) -> None:
        scaled_weight = F.rint(F.col("weight") * _SCALE).cast("int")
        scaled_parts = (part.withColumn("weight", scaled_weight) for part in parts)
        sorted_parts = (
            part.coalesce(workspace.tasks).sortWithinPartitions("key")
            for part in scaled_parts
        )
        with workspace.temporary() as staging:
            weights_df = staging.store_parts(
                sorted_parts, "weights", **_DELTA_ENCODING_OPTIONS
            )
            common_weights, num_weights = _collect_common_weights(
                weights_df, max_common
            )
            self._buckets = bucket_count(weights_df.sparkSession, num_weights)
            self._table = _store_bucketed_weights(weights_df, self._buckets, workspace)
        self._common = self._table.sparkSession.sparkContext.broadcast(common_weights)
        self.all_broadcast = len(common_weights) == num_weights

    def means(self, texts: DataFrame) -> DataFrame:
        """Return the ``mean`` weight per word for each ``digest``; null if ``text`` has no words."""
        broadcast_weights = self._common
        buckets = self._buckets

        def bucket_batch(batch_texts: pa.Array, batch: pa.RecordBatch) -> dict:
            return _bucket_texts(
                broadcast_weights.value,
                buckets,
                batch_texts,
                batch["digest"].to_numpy(),
            )

        occurrences_df = map_texts(
            texts.select("digest", "text"), bucket_batch, _TEXT_ROW_SCHEMA
        )
        weights_df = self._table.withColumn("kind", F.lit(_WEIGHTS))
        combined_df = occurrences_df.unionByName(weights_df, allowMissingColumns=True)
        sorted_df = combined_df.repartition("bucket").sortWithinPartitions(
            "bucket", "kind"
        )
        partial_sums_df = sorted_df.mapInArrow(
            partial(_bucket_partial_sums, buckets), _SUMS.schema
        )
        sums_df = partial_sums_df.groupBy("bucket").applyInArrow(
            _merge_partial_sums, "digest long, total long, words long"
        )
        return sums_df.select(
            "digest", (F.try_divide("total", "words") / _SCALE).alias("mean")
        )

    def broadcast_mean(self, text: Column) -> Column:
        """Compute the same mean as ``means`` without a shuffle. Requires ``all_broadcast``."""
        if not self.all_broadcast:
            raise ValueError(
                "some weights are not broadcast, so they need the join of means()"
            )
        broadcast_weights = self._common

        def compute_means(texts: pa.Array) -> pa.Array:
            totals, word_counts, *_ = _sum_common_weights(
                broadcast_weights.value, texts
            )
            return pa.array(
                totals / np.maximum(word_counts, 1) / _SCALE, mask=word_counts == 0
            )

        return text_udf(self._table.sparkSession, compute_means, "double")(text)


def _collect_common_weights(weights_df: DataFrame, limit: int) -> tuple[pd.Series, int]:
    """Return the weights in the top frequency bands that fit ``limit``, and the total row count."""
    banded_df = weights_df.withColumn("band", F.floor(4 * F.log2("uses")))
    band_counts = (
        banded_df.groupBy("band").count().toArrow().sort_by([("band", "descending")])
    )
    top_bands = band_counts["band"].to_numpy()[
        np.cumsum(band_counts["count"].to_numpy()) <= limit
    ]
    common_weights = (
        banded_df.where(F.col("band").isin(top_bands.tolist()))
        .select("key", "weight")
        .toArrow()
    )
    return common_weights.to_pandas().groupby("key")["weight"].sum(), sum(
        band_counts["count"].to_pylist()
    )


def _store_bucketed_weights(
    weights_df: DataFrame, buckets: int, workspace: Workspace
) -> DataFrame:
    """Store the keys and weights as packed arrays, with a few rows per bucket."""
    nonzero_df = (
        weights_df.where("weight != 0")
        .select("key", "weight")
        .coalesce(workspace.tasks)
    )
    with narrow_batches(weights_df.sparkSession):
        bucketed_df = nonzero_df.mapInArrow(
            partial(_bucket_weights, buckets), _KEY_WEIGHTS.schema
        )
        return workspace.store_parts(
            [bucketed_df], "weights", **_SMALL_ROW_GROUP_OPTIONS
        ).coalesce(workspace.tasks)


def _bucket_weights(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_transpose_bytes, _KEY_WEIGHTS.deal_batches("key", buckets, batches))


def _transpose_bytes(rows: pa.RecordBatch, back: bool = False) -> pa.RecordBatch:
    """Apply byte-stream-split encoding to bucketed weights, or decode them if ``back`` is set.

    Sorted keys and small weights have repetitive high bytes, which compress only when contiguous.
    """
    columns = {"bucket": rows["bucket"]}
    for name, dtype in _KEY_WEIGHTS.types.items():
        shape = (dtype.itemsize, -1) if back else (-1, dtype.itemsize)
        byte_matrices = (
            np.frombuffer(value.as_buffer(), np.uint8).reshape(shape)
            for value in rows[name]
        )
        columns[name] = pa.array(
            [matrix.T.tobytes() for matrix in byte_matrices], pa.binary()
        )
    return pa.record_batch(columns)


def _bucket_texts(
    common_weights: pd.Series, buckets: int, texts: pa.Array, digests: np.ndarray
) -> dict:
    """Bucket rare-key counts by key, and per-text totals by digest to avoid skew."""
    totals, word_counts, *rare_occurrences = _sum_common_weights(common_weights, texts)
    text_indices, keys, counts = _count_text_key_pairs(*rare_occurrences)
    key_counts = {"digest": digests[text_indices], "key": keys, "uses": counts}
    text_totals = {"digest": digests, "total": totals, "words": word_counts}
    rows_by_kind = {
        _USES: _KEY_USES.deal(keys, buckets, key_counts),
        _TOTALS: _SUMS.deal(digests, buckets, text_totals),
    }
    kinds = np.repeat(
        list(rows_by_kind), [len(rows["bucket"]) for rows in rows_by_kind.values()]
    )
    combined = pa.concat_tables(
        map(pa.table, rows_by_kind.values()), promote_options="default"
    )
    return {"kind": kinds} | {
        name: combined[name].combine_chunks() for name in combined.column_names
    }


def _bucket_partial_sums(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _SUMS.deal_batches("digest", buckets, _compute_partial_sums(batches))


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's partial sums incrementally, keeping one row per text in memory."""
    running_sums = []
    for batch in batches:
        running_sums = [
            sum_by(pa.concat_tables([*running_sums, _SUMS.unpack(batch)]), "digest")
        ]
    for sums in running_sums:
        yield from sums.to_batches()


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-text partial sums by hash-joining each bucket's weights to its streamed counts."""
    for _, bucket_runs in groupby(_runs(batches), lambda run: run["bucket"][0].as_py()):
        weights = None
        for kind, kind_runs in groupby(bucket_runs, lambda run: run["kind"][0].as_py()):
            if kind == _WEIGHTS:
                weights = _index_weights_by_key(
                    [_transpose_bytes(run, back=True) for run in kind_runs]
                )
            elif kind == _TOTALS:
                for run in kind_runs:
                    yield from sum_by(_SUMS.unpack(run), "digest").to_batches()
            elif weights is not None:
                yield from (
                    _sum_weights_by_text(_KEY_USES.unpack(run), weights)
                    for run in kind_runs
                )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into runs of consecutive rows with the same bucket and kind."""
    for batch in batches:
        start = 0
        for _, rows in groupby(
            zip(batch["bucket"].to_pylist(), batch["kind"].to_pylist())
        ):
            run = batch.slice(start, len(list(rows)))
            start += len(run)
            yield run


def _index_weights_by_key(rows: list[pa.RecordBatch]) -> pd.Series:
    """Index a bucket's weights by key, so the hash table is built once for all probe batches."""
    entries = _KEY_WEIGHTS.unpack(pa.Table.from_batches(rows))
    weights = pd.Series(entries["weight"].to_numpy(), entries["key"].to_numpy())
    return weights if weights.index.is_unique else weights.groupby(level=0).sum()


def _sum_weights_by_text(key_counts: pa.Table, weights: pd.Series) -> pa.RecordBatch:
    digests, keys, counts = (key_counts[name].to_numpy() for name in _KEY_USES.types)
    weight_indices = weights.index.get_indexer(keys)
    weighted_counts = np.multiply(
        weights.to_numpy()[weight_indices],
        counts * (weight_indices >= 0),
        dtype=np.int64,
    )
    run_starts = _find_run_starts(digests)
    totals = np.add.reduceat(weighted_counts, run_starts)
    run_totals = pa.table({"digest": digests[run_starts], "total": totals}).filter(
        totals != 0
    )
    sums = sum_by(run_totals, "digest")
    digests, totals = (sums[name].to_numpy() for name in ("digest", "total"))
    return pa.record_batch(
        {"digest": digests, "total": totals, "words": np.zeros_like(totals)}
    )


def _sum_common_weights(
    common_weights: pd.Series, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return per-text common weight sums and word counts, plus each rare occurrence's text index and key."""
    sequence = build_word_sequence(texts)
    weights = np.append(common_weights.to_numpy(np.int64), 0)
    keys_by_level = sequence.distinct_stems, sequence.distinct_terms, sequence.bigrams
    stem_indices, term_indices, bigram_indices = map(
        common_weights.index.get_indexer, keys_by_level
    )
    word_weights = (weights[stem_indices] + weights[term_indices]).take(
        sequence.codes
    ) + weights[bigram_indices]
    word_counts = np.diff(np.searchsorted(sequence.owners, np.arange(len(texts) + 1)))
    totals = np.diff(lengths_to_offsets(word_weights)[lengths_to_offsets(word_counts)])

    is_rare = (
        (stem_indices < 0).take(sequence.codes),
        (term_indices < 0).take(sequence.codes),
        bigram_indices < 0,
    )
    stem_indices, term_indices, bigram_indices = map(np.flatnonzero, is_rare)
    rare_keys = (
        sequence.distinct_stems[sequence.codes[stem_indices]],
        sequence.terms[term_indices],
        sequence.bigrams[bigram_indices],
    )
    text_indices = sequence.owners[
        np.concatenate([stem_indices, term_indices, bigram_indices])
    ]
    return totals, word_counts, text_indices, np.concatenate(rare_keys)


def _count_text_key_pairs(
    text_indices: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count (text, key) pairs and return their text indices, keys and counts, sorted by text.

    Sorting integers is much faster than hashing pairs, so each occurrence is packed as (text index,
    high key bits, position). If keys collide in those bits, a pair's count may span several rows.
    """
    position_bits = len(keys).bit_length()
    text_bits = int(text_indices.max(initial=1)).bit_length()
    packed = (
        keys.view(np.uint64)
        >> np.uint64(text_bits + position_bits)
        << np.uint64(position_bits)
    )
    packed |= text_indices.astype(np.uint64) << np.uint64(64 - text_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & ((1 << position_bits) - 1)
    text_indices = text_indices[order]
    keys = keys[order]
    run_starts = _find_run_starts(text_indices, keys)
    return (
        text_indices[run_starts],
        keys[run_starts],
        np.diff(run_starts, append=len(keys)),
    )


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)
