"""Tokenize texts into sequences of hashed words and compute document frequencies per class."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    HASH_STEP,
    hash_strings,
    mix64,
    lengths_to_offsets,
    expand_run_lengths,
)
from shelfcast.llm.buckets import EntrySchema, bucket_count, sum_by
from shelfcast.llm.intermediates import HashSplit, Workspace
from shelfcast.llm.words import split_without_punctuation
from shelfcast.llm.workers import map_texts

CLASSES = ("toxic", "ordinary")
# Occurrences in a duplicate passage, already counted in another text, belong to neither class.
USE_KINDS = (*CLASSES, "copied")
COUNT_COLUMNS = tuple(f"{name}_{half}" for name in USE_KINDS for half in (0, 1))
STEM_LETTERS = 4
# Sentinel hash that precedes the first word of a text.
START = 0
# A shared run of this many bigrams is longer than a stock phrase or a sentence, so it was copied.
PASSAGE_BIGRAMS = 32
# Low estimate of a word's size, including its space. Only used to size shuffle buckets.
BYTES_PER_WORD = 4
# Rotating the first word's hash by this many bits makes bigram keys order-sensitive.
_ROTATION = 31
_PASSAGES = EntrySchema(passage=np.int64, digest=np.int64, place=np.int32)
# Counts fit in int16 because they are bounded by the number of texts in one slice.
_TERM_COUNTS = EntrySchema(
    term=np.int64,
    partner=np.int64,
    is_word=bool,
    **dict.fromkeys(COUNT_COLUMNS, np.int16),
)


class WordSequence(NamedTuple):
    """The text index and hashes of each word in a batch. Hashes are signed, as Spark requires.

    ``codes`` holds each word's index into ``distinct_terms`` and ``distinct_stems``.
    """

    owners: np.ndarray
    codes: np.ndarray
    previous: np.ndarray
    terms: np.ndarray
    bigrams: np.ndarray
    distinct_terms: np.ndarray
    distinct_stems: np.ndarray


def build_word_sequence(texts: pa.Array) -> WordSequence:
    """Tokenize the texts and hash their words, stems and bigrams, preserving word order."""
    words = split_without_punctuation(texts)
    distinct_terms = hash_strings(words.distinct)
    prefixes = pc.dictionary_encode(
        pc.utf8_slice_codeunits(words.distinct, 0, STEM_LETTERS)
    )
    stems = mix64(hash_strings(prefixes.dictionary))[prefixes.indices.to_numpy()]
    terms = distinct_terms.take(words.codes)
    previous = np.roll(terms, 1)
    previous[np.diff(words.owners, prepend=-1) != 0] = START
    rotated = previous << np.uint64(_ROTATION) | previous >> np.uint64(64 - _ROTATION)
    hashes = previous, terms, ~(rotated ^ terms), distinct_terms, stems
    return WordSequence(
        words.owners, words.codes, *(array.view(np.int64) for array in hashes)
    )


def bigram_key() -> Column:
    """Return the bigram hash of ``previous`` and ``term``, matching ``build_word_sequence``."""
    high = F.shiftleft("previous", _ROTATION)
    low = F.shiftrightunsigned("previous", 64 - _ROTATION)
    return F.bitwise_not(high.bitwiseOR(low).bitwiseXOR(F.col("term")))


def mark_duplicate_passages(
    examples: DataFrame, text_bytes: int, workspace: Workspace
) -> DataFrame:
    """Add ``copied``, the start positions of passages counted in another text of the same class.

    No term counts are on disk yet, so there is enough space to run this shuffle in a single pass.
    """
    buckets = bucket_count(examples.sparkSession, text_bytes / BYTES_PER_WORD)
    passages = map_texts(
        examples, partial(_bucket_passages, buckets), _PASSAGES.schema
    ).groupBy("bucket")
    duplicates = workspace.store(
        passages.applyInArrow(_find_duplicate_passages, "digest long, place int"),
        "copies",
    )
    duplicate_positions = duplicates.groupBy("digest").agg(
        F.collect_list("place").alias("copied")
    )
    return examples.join(duplicate_positions.hint("merge"), "digest", "left")


def count_terms(examples: DataFrame, text_bytes: int, part: HashSplit) -> DataFrame:
    """Count the ``examples`` (text, label, half, copied) containing each word and bigram in ``part``.

    ``COUNT_COLUMNS`` hold the counts by occurrence type and half. Every row has a ``term``. Word
    rows also have a ``stem``, and bigram rows have ``previous``, which determines their hash split.
    A passage shared by texts of the same class counts toward that class in only one of them.
    """
    buckets = bucket_count(
        examples.sparkSession, text_bytes / BYTES_PER_WORD / part.parts
    )
    output_schema = "term long, previous long, stem long"
    output_schema += "".join(f", {name} long" for name in COUNT_COLUMNS)
    partial_counts = map_texts(
        examples, partial(_count_term_uses, part, buckets), _TERM_COUNTS.schema
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _merge_term_counts, output_schema
    )


def _bucket_passages(buckets: int, texts: pa.Array, batch: pa.RecordBatch) -> dict:
    sequence = build_word_sequence(texts)
    lengths = np.bincount(sequence.owners, minlength=len(texts))
    text_indices, positions = expand_run_lengths(lengths)
    hashes = sequence.bigrams.view(np.uint64) + batch["label"].to_numpy()[
        text_indices
    ].astype(np.uint64)
    window_size = 1
    while window_size < PASSAGE_BIGRAMS:
        step = min(window_size, PASSAGE_BIGRAMS - window_size)
        hashes = mix64(hashes + HASH_STEP) + np.roll(hashes, -step)
        window_size += step
    hashes = hashes.view(np.int64)
    valid_starts = np.flatnonzero(positions + PASSAGE_BIGRAMS <= lengths[text_indices])
    hashes = hashes[valid_starts]
    digests = batch["digest"].to_numpy()[text_indices[valid_starts]]
    columns = {"passage": hashes, "digest": digests, "place": positions[valid_starts]}
    return _PASSAGES.deal(hashes, buckets, columns)


def _find_duplicate_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's positions in all texts except the one with the lowest digest.

    Only that text's positions are retained between batches, however many texts share the passage.
    """
    retained = []
    for batch in batches:
        passages = pa.concat_tables([*retained, _PASSAGES.unpack(batch)])
        codes = pc.dictionary_encode(
            passages["passage"].combine_chunks()
        ).indices.to_numpy()
        digests = passages["digest"].to_numpy()
        min_digests = np.full(len(passages), np.iinfo(np.int64).max)
        np.minimum.at(min_digests, codes, digests)
        is_duplicate = digests != min_digests[codes]
        yield from passages.select(["digest", "place"]).filter(
            is_duplicate
        ).to_batches()
        retained = [passages.filter(~is_duplicate)]


def _count_term_uses(
    part: HashSplit, buckets: int, texts: pa.Array, batch: pa.RecordBatch
) -> dict:
    """Count the texts containing each word and bigram in ``part``, by occurrence type and half.

    ``partner`` holds the stem for a word and the preceding word for a bigram.
    """
    sequence = build_word_sequence(texts)
    duplicate_positions = batch["copied"]
    offsets = lengths_to_offsets(np.bincount(sequence.owners, minlength=len(texts)))
    starts = (
        offsets[pc.list_parent_indices(duplicate_positions).to_numpy()]
        + duplicate_positions.flatten().to_numpy()
    )
    start_counts = np.bincount(starts, minlength=offsets[-1] + 1)
    end_counts = np.bincount(starts + PASSAGE_BIGRAMS, minlength=offsets[-1] + 1)
    # Count each text's duplicate passages as a virtual text, indexed after all the real ones.
    labels = batch["label"].to_numpy()
    halves = batch["half"].to_numpy()
    column_indices = np.concatenate(
        [2 * (1 - labels) + halves, 2 * USE_KINDS.index("copied") + halves]
    )
    text_indices = sequence.owners + len(texts) * (
        np.cumsum(start_counts - end_counts)[:-1] > 0
    )

    word_positions, bigram_positions = (
        np.flatnonzero(part.holds(hashes))
        for hashes in (sequence.terms, sequence.previous)
    )
    positions = np.concatenate([word_positions, bigram_positions])
    keys = pc.dictionary_encode(
        np.concatenate(
            [sequence.terms[word_positions], sequence.bigrams[bigram_positions]]
        )
    )
    codes = keys.indices.to_numpy()
    num_keys = len(keys.dictionary)
    pairs = np.sort(text_indices[positions] << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    flat_indices = column_indices[pairs >> 32] * num_keys + (pairs & 0xFFFFFFFF)
    counts = np.bincount(flat_indices, minlength=len(COUNT_COLUMNS) * num_keys).reshape(
        len(COUNT_COLUMNS), num_keys
    )

    occurrence_by_key = np.empty(num_keys, np.int64)
    occurrence_by_key[codes] = np.arange(len(codes))
    positions = positions[occurrence_by_key]
    is_word = occurrence_by_key < len(word_positions)
    partners = np.where(
        is_word,
        sequence.distinct_stems[sequence.codes[positions]],
        sequence.previous[positions],
    )
    columns = {
        "term": sequence.terms[positions],
        "partner": partners,
        "is_word": is_word,
    }
    return _TERM_COUNTS.deal(
        keys.dictionary.to_numpy(), buckets, columns | dict(zip(COUNT_COLUMNS, counts))
    )


def _merge_term_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts, sorting by term to reduce storage size."""
    key_columns = "term", "partner", "is_word"
    sums = sum_by(_TERM_COUNTS.unpack(bucket), *key_columns).sort_by("term")
    term, partner, is_word = (sums[name] for name in key_columns)
    # Deriving these from ``partner`` in Spark would prevent shuffle reuse between two consumers.
    previous = pc.if_else(is_word, None, partner)
    stem = pc.if_else(is_word, partner, None)
    columns = {"term": term, "previous": previous, "stem": stem}
    return pa.table(columns | {name: sums[name] for name in COUNT_COLUMNS})
