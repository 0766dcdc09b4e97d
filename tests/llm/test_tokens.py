"""Test token counts and sequence packing against the tokenizer libraries and a naive packer."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_sequences,
    plan_packing,
)
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.tokenizing import TokenizerFile, load_tokenizer, tokenizer_path
from tests.llm.corpus import read_texts, text

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
CHARACTERS = " \n\r\t\0.,;'▁\u0301\xa0\u2003ΣİＡ漢😀7"
FRAGMENTS = [*CHARACTERS, "  ", "the", "It's", "();", "<s>", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
    "".join
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "x" * 20_000,
    text(1, 30_000),
    "".join(FRAGMENTS),
    "to",
    "to",
]


def load_reference_encoder(name: str):
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda content: hf_tokenizer.encode(content, add_special_tokens=False).ids


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def pack_naively(lengths: list[int], capacity: int) -> list[int]:
    """Pack items one at a time and return the sorted sequence lengths."""
    seq_lengths = []
    large_items = sorted(n for n in lengths if 3 * n > capacity)
    while large_items:
        seq_lengths.append(large_items.pop())
        if candidates := [n for n in large_items if seq_lengths[-1] + n <= capacity]:
            seq_lengths[-1] += candidates[-1]
            large_items.remove(candidates[-1])
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidates := [used for used in seq_lengths if used + length <= capacity]:
            seq_lengths[seq_lengths.index(max(candidates))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def get_contiguous_fills(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting contiguity."""
    seq_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence]
        seq_lengths[sequence] += length
    return sorted(seq_lengths.values())


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
def test_pre_tokenized_ids_match_full_text_encoding(name):
    tokenizer = load_tokenizer(TokenizerFile.read(tokenizer_path(name)))
    encode = load_reference_encoder(name)
    assert len(tokenizer.pre_tokens(pa.array(["one two three"])).values) == 3

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_matches_reference(texts):
        assert tokenizer.ids(pa.array(texts)).to_pylist() == [
            as_bytes(encode(t)) for t in texts
        ]

    assert_matches_reference()


def test_skips_pre_tokenization_when_merges_cross_word_boundaries():
    merges = [("e", " "), ("e ", "w")]
    vocabulary = {token: n for n, token in enumerate(["e", " ", "w", "e ", "e w"])}
    hf_tokenizer = tokenizers.Tokenizer(tokenizers.models.BPE(vocabulary, merges))
    tokenizer = load_tokenizer(
        TokenizerFile(hf_tokenizer.to_str().encode(), is_json=True)
    )
    assert tokenizer.ids(pa.array(["e w"])).to_pylist() == [as_bytes([4])]


@pytest.mark.parametrize(
    "name, max_common", [(PIECES, 0), (PIECES, 200), (WORDS, 100_000)]
)
def test_counts_tokens_in_edge_case_rows_with_any_join_strategy(
    table, name, max_common
):
    rows = [
        (n // 2 or None, t, "x")
        for n, t in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[-1:])
    ]
    docs = table(rows, "doc_id long, text string, n_tokens string")
    result = count_tokens(docs, tokenizer_path(name), max_common)
    encode = load_reference_encoder(name)
    expected = [(n, len((t or "").encode()), len(encode(t or ""))) for n, t, _ in rows]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_token_counts_match_reference_on_sample_data(spark, sample_dir):
    encode = load_reference_encoder(PIECES)
    counts = {
        n: (len(t.encode()), len(encode(t))) for n, t in read_texts(sample_dir).items()
    }
    expected = [
        (n, n_bytes, n_tokens, n_tokens > 4096)
        for n, (n_bytes, n_tokens) in counts.items()
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(expected)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_packing_plan_matches_naive_packing(lengths):
    placements, ranks = [], []
    for p in plan_packing(Counter(lengths), 24):
        for index in range(p.items):
            sequence, slot = divmod(index, p.per_sequence)
            placements.append(
                (
                    p.first_sequence + sequence,
                    p.first_offset + slot * p.length,
                    p.length,
                )
            )
            ranks.append((p.length, p.first_rank + index))
    assert get_contiguous_fills(placements) == pack_naively(lengths, 24)
    assert sorted(ranks) == [
        (n, r) for n in sorted(set(lengths)) for r in range(lengths.count(n))
    ]


def test_packing_plan_size_is_bounded_regardless_of_item_count():
    histogram = {length: 10**12 // length + length for length in range(1, 2049)}
    assert len(plan_packing(histogram, 2048)) < 20_000


def test_sequences_preserve_token_ids_of_edge_case_rows(table):
    texts = [*EDGE_CASE_TEXTS, "to", "a " * 63, "a " * 64]
    rows = [(n // 2 or None, t, 5) for n, t in enumerate(texts)]
    docs = table(rows, "doc_id long, text string, piece long")
    packed = pack_sequences(
        tokenize_and_chunk(docs, tokenizer_path(WORDS), 64, end_id=0), 64
    )
    chunk_counts = Counter()
    for _, ids, length, offsets in assemble_sequences(packed).collect():
        assert len(ids) == 4 * length <= 4 * 64
        chunk_counts.update(
            bytes(ids[4 * a : 4 * b]) for a, b in zip(offsets, [*offsets[1:], length])
        )
    encode = load_reference_encoder(WORDS)
    tokenized_docs = [encode(t or "") + [0] for _, t, _ in rows]
    chunks = (
        ids[start : start + 64]
        for ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    assert chunk_counts == Counter(map(as_bytes, chunks))


def test_packing_preserves_extra_columns_and_handles_skewed_lengths(table):
    rows = [(n, 0, 7 if n % 3 else n % 10 + 1, "r", "i", "o") for n in range(600)]
    schema = (
        "doc_id long, piece int, length int, rank string, item string, offset string"
    )
    packed = pack_sequences(table(rows, schema), 20).collect()
    assert sorted(row[:5] for row in packed) == [row[:5] for row in rows]
    placements = [(row.sequence_id, row.offset, row.length) for row in packed]
    assert get_contiguous_fills(placements) == pack_naively(
        [row[2] for row in rows], 20
    )


def test_packing_rejects_invalid_lengths(table):
    with pytest.raises(ValueError, match="3 items"):
        pack_sequences(
            table([(1, 0), (2, 21), (3, None)], "id long, length long"), 20, key=["id"]
        )


def test_packing_on_sample_data(spark, sample_dir):
    packed = queries.packed_pieces(spark, sample_dir).collect()
    encode = load_reference_encoder(WORDS)
    expected = []
    for doc_id, content in read_texts(sample_dir).items():
        ids = encode(content) + [0]
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(as_bytes(chunk)))
            )
    assert sorted(row[:5] for row in packed) == sorted(expected)
    seq_lengths = get_contiguous_fills(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert (
        max(seq_lengths) <= 2048 and sum(seq_lengths) / (2048 * len(seq_lengths)) > 0.99
    )


def test_empty_tables(table):
    assert count_tokens(table([]), tokenizer_path(PIECES)).isEmpty()
    assert queries.pack_documents(table([])).isEmpty()
