"""Tokenizers that work pre-token by pre-token, so that a repeated word is encoded once.

A pre-token is a stretch of text that no token reaches out of, typically a word with the space
before it. Encoding the pre-tokens one by one gives exactly the ids of the whole text.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import chain, pairwise, product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import (
    from_byte_buffers,
    mix64,
    lengths_to_offsets,
    to_byte_buffers,
)

Encoder = Callable[[pa.StringArray], pa.BinaryArray]

ID_TYPE = np.dtype("<u4")
# A worker's cache takes at most 64 MB. Pre-tokens of over 23 bytes or 9 ids aren't cached.
CACHE_SLOTS = 1 << 20
_KEY_BYTES, _VALUE_BYTES = 24, 40
_ENCODE_BATCH_SIZE = 512
_SPACE_MARK = "▁"
# Texts on which a tokenizer must agree with its own library before it is trusted with cuts.
_PROBE_TEXTS = [
    "One word,  two spaces.\n\nNew part; it's 3.14 \t ends. ",
    " É́t  ﬁ <s> <|endoftext|>.\r\n 漢字, a▁ b ...\n",
]


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer's file, so that executors needn't see its path."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """A ``.json`` file of the tokenizers library, or else a sentencepiece model."""
        return cls(Path(path).read_bytes(), Path(path).suffix == ".json")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """Cuts texts into pre-tokens and encodes these. Ids are little-endian 32-bit numbers.

    ``cuts[a, b]`` says that a pre-token ends between the bytes a and b. ``prefix`` is what the
    tokenizer puts before every text that isn't empty.
    """

    def __init__(self, encode: Encoder, cuts: np.ndarray, prefix: str = "") -> None:
        self._encode = encode
        self._cuts = cuts.ravel()
        self._prefix = prefix
        self._cache = np.zeros((CACHE_SLOTS, _KEY_BYTES + _VALUE_BYTES), np.uint8)

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Each text's pre-tokens in UTF-8, dictionary-encoded."""
        if self._prefix:
            prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, offsets = to_byte_buffers(texts)
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_edge[offsets] = True
        edges = np.flatnonzero(is_edge)
        firsts = np.searchsorted(edges, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            firsts, pc.dictionary_encode(from_byte_buffers(data, edges))
        )

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """The number of tokens in each pre-token."""
        return (
            np.diff(to_byte_buffers(self._encode_in_parts(pre_tokens))[1])
            // ID_TYPE.itemsize
        )

    def ids(self, texts: pa.Array) -> pa.BinaryArray:
        """Each text's ids."""
        lists = self.pre_tokens(texts)
        ids = self._cached_ids(lists.values.dictionary).take(lists.values.indices)
        data, offsets = to_byte_buffers(ids)
        return from_byte_buffers(data, offsets[lists.offsets.to_numpy()])

    def _cached_ids(self, pre_tokens: pa.Array) -> pa.BinaryArray:
        """Look each pre-token up in the one slot that it hashes to. New ones take their slot."""
        keys = _to_padded_rows(pre_tokens, _KEY_BYTES)
        slots = reduce(
            lambda hashed, part: mix64(hashed + part), keys.view(np.uint64).T, 0
        )
        slots = (slots % CACHE_SLOTS).astype(np.int64)
        entries = self._cache[slots]
        is_new = (entries[:, :_KEY_BYTES] != keys).any(axis=1)

        encoded = self._encode_in_parts(pre_tokens.filter(is_new))
        added = np.hstack([keys[is_new], _to_padded_rows(encoded, _VALUE_BYTES)])
        fits = (added[:, 0] < _KEY_BYTES) & (added[:, _KEY_BYTES] < _VALUE_BYTES)
        self._cache[slots[is_new][fits]] = added[fits]

        known = _from_padded_rows(entries[~is_new, _KEY_BYTES:])
        places = np.where(is_new, len(known) + is_new.cumsum(), (~is_new).cumsum()) - 1
        return pa.concat_arrays([known, encoded]).take(places)

    def _encode_in_parts(self, pre_tokens: pa.Array) -> pa.BinaryArray:
        strings = pre_tokens.cast(pa.string())
        starts = range(0, len(strings), _ENCODE_BATCH_SIZE)
        parts = [
            self._encode(strings.slice(start, _ENCODE_BATCH_SIZE)) for start in starts
        ]
        return pa.chunked_array(parts, pa.binary()).combine_chunks()


@lru_cache(maxsize=1)
def load_tokenizer(file: TokenizerFile) -> Tokenizer:
    """The tokenizer of a file, kept for the worker's next task.

    It adds no special tokens and neither truncates nor pads. If it normalizes texts in a way that
    reaches across the cuts, each whole text is treated as one pre-token.
    """
    encode, tokenizer = (
        _load_json_tokenizer if file.is_json else _load_sentencepiece_tokenizer
    )(file.content)
    probes = pa.array(_PROBE_TEXTS)
    if tokenizer.ids(probes).equals(encode(probes)):
        return tokenizer
    return Tokenizer(encode, np.zeros((256, 256), bool))


def _load_json_tokenizer(content: bytes) -> tuple[Encoder, Tokenizer]:
    """Splitting patterns end a word where white space, a full stop or a comma starts."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
    library = tokenizers.Tokenizer.from_buffer(content)
    library.no_truncation()
    library.no_padding()

    ends_of_spaces = [
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    ]
    cuts = np.zeros((256, 256), bool)
    cuts[:, list(b" \n")] = True
    cuts[ends_of_spaces] = False
    cuts[np.ix_(list(ascii_letters.encode()), list(b".,"))] = True

    def encode(texts: pa.Array) -> pa.BinaryArray:
        found = library.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return _id_lists_to_binary([each.ids for each in found])

    def encode_joined(pre_tokens: pa.Array) -> pa.BinaryArray:
        """Each call of the library has a price, so neighbors with a cut between them share one."""
        data, edges = to_byte_buffers(pre_tokens)
        firsts = np.flatnonzero(
            np.r_[True, ~cuts[data[edges[1:-1] - 1], data[edges[1:-1]]], True]
        )
        characters = lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        ids, offsets = [], []
        for first, stop in pairwise(firsts):
            run = data[edges[first] : edges[stop]].tobytes().decode()
            found = library.encode(run, add_special_tokens=False)
            starts = characters[first:stop] - characters[first]
            offsets.append(
                len(ids) + np.searchsorted([at for at, _ in found.offsets], starts)
            )
            ids += found.ids
        return _split_ids(
            np.array(ids, ID_TYPE), np.concatenate([*offsets, [len(ids)]])
        )

    return encode, Tokenizer(encode_joined, cuts)


def _load_sentencepiece_tokenizer(content: bytes) -> tuple[Encoder, Tokenizer]:
    """Cut beside spaces and punctuation, unless some piece holds the two bytes side by side."""
    library = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(texts: pa.Array, lead: str = "") -> pa.BinaryArray:
        led = [lead + text for text in texts.to_numpy(zero_copy_only=False)]
        skipped = len(library.encode(lead))
        return _id_lists_to_binary(
            [ids[skipped:] for ids in library.encode(led, num_threads=1)]
        )

    separators = [code for code in range(128) if not chr(code).isalnum()]
    cuts = np.zeros((256, 256), bool)
    cuts[separators] = cuts[:, separators] = True
    for piece in library.id_to_piece(list(range(library.get_piece_size()))):
        for left, right in pairwise(piece):
            for before, after in product(
                _get_byte_variants(left), _get_byte_variants(right)
            ):
                cuts[before[-1], after[0]] = False
    # The library puts a space before every text. A line break, which joins nothing, takes it up.
    return encode, Tokenizer(partial(encode, lead="\n"), cuts, prefix=" ")


def _get_byte_variants(character: str) -> list[bytes]:
    """How a character of a piece can appear in a text."""
    return (
        [character.encode(), b" "] if character == _SPACE_MARK else [character.encode()]
    )


def _id_lists_to_binary(lists: list[list[int]]) -> pa.BinaryArray:
    ids = np.fromiter(chain.from_iterable(lists), ID_TYPE)
    return _split_ids(ids, lengths_to_offsets(list(map(len, lists))))


def _split_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return from_byte_buffers(ids.view(np.uint8), offsets * ID_TYPE.itemsize)


def _to_padded_rows(values: pa.BinaryArray, width: int) -> np.ndarray:
    """Each value as its length, its bytes and then zeros. A length of ``width`` means too long."""
    data, offsets = to_byte_buffers(values)
    lengths = np.diff(offsets)
    rows = sliding_window_view(np.pad(data, (1, width)), width)[offsets[:-1]]
    rows *= np.arange(width) <= lengths[:, None]
    rows[:, 0] = np.minimum(lengths, width)
    return rows


def _from_padded_rows(rows: np.ndarray) -> pa.BinaryArray:
    lengths, content = rows[:, 0], rows[:, 1:]
    return from_byte_buffers(
        content[np.arange(content.shape[1]) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )
