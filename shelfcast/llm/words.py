"""Tokenize batches of texts into words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import from_byte_buffers, lengths_to_offsets, to_byte_buffers

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Non-ASCII whitespace characters. The ideographic space has the highest code point.
_WIDE_SPACES = [
    chr(code).encode() for code in range(128, ord("\u3000") + 1) if chr(code).isspace()
]


class Words(NamedTuple):
    """A batch's words in order, each as an index into ``distinct`` and the index of its text."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on whitespace into lowercase tokens, keeping punctuation."""
    # Trim first: Arrow doesn't reliably split on whitespace at the very end of an array.
    token_lists = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    )
    encoded = pc.dictionary_encode(token_lists.flatten())
    is_nonempty = pc.binary_length(token_lists.flatten()).to_numpy() > 0
    text_indices = pc.list_parent_indices(token_lists).to_numpy()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty],
        text_indices[is_nonempty],
    )


def split_without_punctuation(texts: pa.Array) -> Words:
    """Split texts into lowercase words without punctuation. ASCII punctuation is also a delimiter."""
    data, offsets = to_byte_buffers(texts)
    data = np.frombuffer(bytearray(data).translate(_PUNCTUATION_TO_SPACE), np.uint8)
    _replace_wide_spaces(data)
    words, text_indices = _split_at_spaces(data, offsets)
    encoded = pc.dictionary_encode(words)
    distinct = pc.utf8_lower(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    is_non_ascii = pc.invert(pc.string_is_ascii(distinct))
    stripped = pc.replace_substring_regex(
        distinct.filter(is_non_ascii), _NON_WORD_PATTERN, ""
    )
    normalized = pc.replace_with_mask(distinct, is_non_ascii, stripped)
    is_nonempty = (pc.binary_length(normalized).to_numpy() > 0)[codes]
    return Words(normalized, codes[is_nonempty], text_indices[is_nonempty])


def _replace_wide_spaces(data: np.ndarray) -> None:
    """Replace multibyte whitespace with ASCII spaces in place, so splitting needs no decoding."""
    lead_positions = np.flatnonzero(data >= 0xC0)
    lead_positions = lead_positions[
        np.isin(
            data[lead_positions],
            list({space[0] for space in _WIDE_SPACES}),
            kind="sort",
        )
    ]
    for space in _WIDE_SPACES:
        starts = lead_positions
        for offset, byte in enumerate(space):
            starts = starts[data[starts + offset] == byte]
        data[starts[:, None] + np.arange(len(space))] = ord(" ")


def _split_at_spaces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split at spaces and text boundaries, returning the words and each word's text index."""
    is_word_byte = np.concatenate([[False], data != ord(" "), [False]])
    is_start = is_word_byte[1:] > is_word_byte[:-1]
    is_end = is_word_byte[1:] < is_word_byte[:-1]
    is_start[offsets], is_end[offsets] = (
        is_word_byte[offsets + 1],
        is_word_byte[offsets],
    )
    starts = np.flatnonzero(is_start)
    word_bytes = np.frombuffer(data.tobytes().translate(None, b" "), np.uint8)
    words = from_byte_buffers(
        word_bytes, lengths_to_offsets(np.flatnonzero(is_end) - starts)
    ).view(pa.string())
    return words, np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
