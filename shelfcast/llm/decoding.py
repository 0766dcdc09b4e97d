"""Decode nested encodings in a text, mapping decoded characters back to their source offsets.

Decoded bytes are stored as Latin-1 strings, so the same patterns work on text and binary data.
"""

import bz2
import lzma
import re
import struct
import zlib
from binascii import a2b_base64
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from html import unescape
from typing import NamedTuple
from unicodedata import category, normalize
from urllib.parse import unquote_plus

Span = tuple[int, int]
Decoded = tuple[str, Callable[[int, int], Span]]

MAX_EXPANSION_RATIO = 8
_BASE64 = re.compile(r"[\w+/-]{16,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*", re.ASCII)
_URL_SAFE_TRANSLATION = str.maketrans("-_", "+/")
_LINE_BREAK = re.compile(r"\r?\n")
# Form encoding uses "+" for a space, but a "+" not adjacent to an escaped ":" or "=" may be base64.
_PERCENT_ESCAPE = re.compile(r"%3[ADad]\+*|%[0-9A-Fa-f]{2}|\+(?=\+{0,40}%3[ADad])")
_UNICODE_ESCAPE = re.compile(
    r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\}|[\\/\"'])"
)
# Full-width ASCII variants, the no-break space, and zero-width characters.
_LOOKALIKE = re.compile(r"[\uff01-\uff5e\u3000\xa0\xad\u200b-\u200d\u2060\ufeff]")
_HTML_ENTITY = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});")
_UTF16 = re.compile(r"[ -~](?:\0[\t\n\r -~]){11,}+")
# The magic bytes of gzip, zlib, bzip2 and xz streams, and the header of a deflated zip member.
_COMPRESSION_HEADER = re.compile(
    "\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\0"
    "|PK\x03\x04[\0-\xff]{4}\x08\0[\0-\xff]{20}"
)
_TEXT_OR_COMPRESSED = re.compile(f"[\0 -~]{{12}}|{_COMPRESSION_HEADER.pattern}")
_CHUNK_SIZE = 4096


class Layer(NamedTuple):
    """Decoded text with its parent layer and a function that maps its spans to the parent."""

    text: str
    encoding: str = ""
    parent: "Layer | None" = None
    to_parent: Callable[[int, int], Span] | None = None

    def trace(self, start: int, end: int) -> tuple[int, int, list[str]]:
        """Return a span's offsets in the original text and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            encodings.append(layer.encoding)
            layer = layer.parent
        return start, end, encodings[::-1]


@dataclass
class _EncodedSegment:
    """An encoded segment of the original text, with a running count of decoded characters."""

    start: int
    end: int
    decoded: int = 0
    is_cut_short: bool = False

    @property
    def allowance(self) -> int:
        """The number of characters that can still be decoded without using the shared budget."""
        return max(MAX_EXPANSION_RATIO * (self.end - self.start) - self.decoded, 0)


class DecodedLayers:
    """A breadth-first iterable over a text and all layers decoded from it, to any depth.

    A layer with the same text and source span as an earlier one is a cycle and is skipped.

    Each encoded segment may expand to ``MAX_EXPANSION_RATIO`` times its length, after which it uses
    a shared budget of ``budget`` characters. This keeps the work linear in the text length and stops
    a decompression bomb from masking adjacent content. After iteration, ``unfinished`` holds the
    spans of the segments that exceeded the budget.
    """

    def __init__(self, text: str, budget: int) -> None:
        self.unfinished: list[Span] = []
        self._text = text
        self._budget = budget

    @property
    def exhausted(self) -> bool:
        """Whether any segment ran out of budget before it was fully decoded."""
        return bool(self.unfinished)

    def __iter__(self) -> Iterator[Layer]:
        full_span = 0, len(self._text)
        queue = deque([(Layer(self._text), _EncodedSegment(*full_span))])
        seen = {(self._text, *full_span)}
        while queue:
            layer, segment = queue.popleft()
            yield layer
            for child in self._children(layer, segment):
                start, end, encodings = child.trace(0, len(child.text))
                self._charge(segment, len(child.text) + len(encodings) ** 2)
                if (child.text, start, end) not in seen:
                    seen.add((child.text, start, end))
                    queue.append(
                        (
                            child,
                            segment if layer.parent else _EncodedSegment(start, end),
                        )
                    )

    def _children(self, layer: Layer, segment: _EncodedSegment) -> Iterator[Layer]:
        decoders = {
            "url": _unescape_lines(layer.text, _PERCENT_ESCAPE, _decode_percent_escape),
            "unicode": _unescape_lines(
                layer.text, _UNICODE_ESCAPE, _decode_unicode_escape
            ),
            "html": _unescape_lines(layer.text, _HTML_ENTITY, unescape),
            "utf-16": _narrowed(layer.text),
            "base64": _decode_base64_runs(layer.text),
            "compressed": _decompress_streams(
                layer.text, segment.allowance + self._budget + 1
            ),
        }
        if layer.encoding in (
            "",
            "html",
        ):  # Other layers may contain raw bytes rather than text.
            decoders["lookalike"] = _unescape_lines(
                layer.text, _LOOKALIKE, _normalize_character
            )
        for encoding, decoder in decoders.items():
            while not segment.is_cut_short and (decoded := next(decoder, None)):
                yield Layer(decoded[0], encoding, layer, decoded[1])

    def _charge(self, segment: _EncodedSegment, num_chars: int) -> None:
        self._budget -= max(num_chars - segment.allowance, 0)
        segment.decoded += num_chars
        if self._budget < 0:
            self._budget, segment.is_cut_short = 0, True
            self.unfinished.append((segment.start, segment.end))


def _decode_percent_escape(escape: str) -> str:
    return unquote_plus(escape, "latin-1")


def _normalize_character(character: str) -> str:
    return "" if category(character) == "Cf" else normalize("NFKC", character)


def _decode_unicode_escape(escape: str) -> str:
    digits = escape[1:].strip("xuU{}")
    return chr(int(digits, 16)) if digits.isalnum() else digits


def _unescape_lines(
    text: str, escapes: re.Pattern, decode: Callable[[str], str]
) -> Iterator[Decoded]:
    """Unescape and yield each line that contains escapes, keeping the full line for context."""
    end = 0
    while match := escapes.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) + 1 or len(text)
        yield _replace_with_span_map(text, start, end, escapes, decode)


def _replace_with_span_map(
    text: str, start: int, end: int, pattern: re.Pattern, replace: Callable[[str], str]
) -> Decoded:
    parts = []
    output_offsets = [0]
    source_offsets = [start]
    for match in pattern.finditer(text, start, end):
        parts.append(text[source_offsets[-1] : match.start()] + replace(match[0]))
        output_offsets.append(output_offsets[-1] + len(parts[-1]))
        source_offsets.append(match.end())

    def to_source_offset(position: int) -> int:
        part_idx = bisect_right(output_offsets, position) - 1
        return source_offsets[part_idx] + position - output_offsets[part_idx]

    return "".join(parts) + text[source_offsets[-1] : end], lambda a, b: (
        to_source_offset(a),
        to_source_offset(b),
    )


def _narrowed(text: str) -> Iterator[Decoded]:
    """Decode runs of ASCII characters encoded as UTF-16, in either byte order."""
    if "\0" in text:
        for match in _UTF16.finditer(text):
            yield match[0][::2], lambda a, b, offset=match.start(): (
                offset + 2 * a,
                offset + 2 * b - 1,
            )


def _decode_base64_runs(text: str) -> Iterator[Decoded]:
    """Yield text or compressed data decoded from standard, URL-safe or line-wrapped base64.

    The encoding can start anywhere in a run, e.g. after a URL path, so all alignments are tried.
    """
    for match in _BASE64.finditer(text):
        encoded, to_text = _replace_with_span_map(
            text, *match.span(), _LINE_BREAK, lambda _: ""
        )
        for skipped in range(4):
            aligned = encoded[skipped:].translate(_URL_SAFE_TRANSLATION)
            aligned = aligned[:-1] if len(aligned) % 4 == 1 else aligned
            decoded = a2b_base64(aligned + "==").decode("latin-1")
            if _TEXT_OR_COMPRESSED.search(decoded):
                yield decoded, partial(_map_base64_span, to_text, skipped)


def _map_base64_span(
    to_text: Callable[[int, int], Span], skipped: int, start: int, end: int
) -> Span:
    """Map a decoded byte range to the span of base64 characters that encode any of its bits."""
    return to_text(skipped + start * 4 // 3, skipped + (end * 4 + 2) // 3)


def _decompress_streams(text: str, max_bytes: int) -> Iterator[Decoded]:
    """Decompress each stream up to its first error. Decoded spans map to the whole stream.

    An error discards the current chunk's output, so a corrupt stream is retried byte by byte. The
    retry is skipped for zlib, whose two-byte header produces too many false positives.
    """
    for header in _COMPRESSION_HEADER.finditer(text):
        content, end, is_valid = _decompress_stream(header, max_bytes, _CHUNK_SIZE)
        if not is_valid and len(header[0]) > 2:
            content, end, _ = _decompress_stream(header, max_bytes, 1)
        if content:
            yield content.decode("latin-1"), lambda a, b, span=(
                header.start(),
                end,
            ): span


def _decompress_stream(
    header: re.Match, max_bytes: int, chunk_size: int
) -> tuple[bytearray, int, bool]:
    """Return up to ``max_bytes`` of output, the input end offset and whether no error occurred."""
    text, content = header.string, bytearray()
    decompressor, end = _create_decompressor(header)
    try:
        while end < len(text) and len(content) < max_bytes and not decompressor.eof:
            chunk = text[end : end + chunk_size].encode("latin-1", "replace")
            content += decompressor.decompress(chunk, max_bytes - len(content))
            end += len(chunk) - len(decompressor.unused_data)
    except (zlib.error, lzma.LZMAError, OSError):
        return content, end, False
    return content, end, True


def _create_decompressor(header: re.Match):
    """Return a decompressor for the header's format and the offset where its input starts."""
    if header[0].startswith("PK"):
        name_length, extra_length = struct.unpack(
            "<HH", header[0][-4:].encode("latin-1")
        )
        return (
            zlib.decompressobj(wbits=-zlib.MAX_WBITS),
            header.end() + name_length + extra_length,
        )
    if header[0].startswith("BZh"):
        return bz2.BZ2Decompressor(), header.start()
    if "7zXZ" in header[0]:
        return lzma.LZMADecompressor(memlimit=128 << 20), header.start()
    return zlib.decompressobj(wbits=32 + zlib.MAX_WBITS), header.start()
