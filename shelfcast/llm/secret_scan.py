"""Detect credentials in text, including in nested URL, Unicode, base64 and compression layers."""

import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.decoding import MAX_EXPANSION_RATIO, DecodedLayers, Span
from shelfcast.llm.workers import sanitized_text, text_udf

_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
# Maps each kind to a regex, whose last group captures the secret, and a minimum secret length.
# Covers values assigned to sensitive names, cloud access key ids and long hexadecimal strings.
SECRET_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
PLACEHOLDER = "[REDACTED]"
MAX_EXPANSION = 16 << 20
_SCAN_SCHEMA = """struct<
    secrets: array<struct<kind: string, start: long, end: long, encodings: array<string>>>,
    fully_decoded: boolean>"""


def with_secrets(
    docs: DataFrame, max_expansion: int = MAX_EXPANSION, whole_matches: bool = False
) -> DataFrame:
    """Add the ``secrets`` found in each row's full ``text``, ordered by start, kind and end.

    Each secret has a ``kind``, a ``start`` and exclusive ``end`` offset in code points, and its
    ``encodings``, outermost first (empty for plaintext). Each kind is matched independently, so
    spans of different kinds can overlap. An assignment's span covers only the value; with
    ``whole_matches`` it starts at the variable name.

    ``fully_decoded`` is false if decoding of a span was aborted because the decoded layers exceeded
    ``MAX_EXPANSION_RATIO`` times the text length plus ``max_expansion`` characters, as with a
    decompression bomb. All plaintext secrets are still reported and other spans are still decoded.

    Null and empty texts have no secrets. Rows are scanned independently, without a shuffle, so
    duplicates are kept. Existing ``secrets`` and ``fully_decoded`` columns are overwritten and all
    others are preserved.
    """
    scan_fn = partial(scan, whole_matches=whole_matches)
    scan_udf = text_udf(
        docs.sparkSession,
        partial(_apply_to_texts, scan_fn, max_expansion),
        _SCAN_SCHEMA,
    )
    docs = docs.withColumn("secrets", scan_udf(sanitized_text()))
    return docs.withColumns(
        {name: F.col("secrets")[name] for name in ("fully_decoded", "secrets")}
    )


def redact_secrets(docs: DataFrame, max_expansion: int = MAX_EXPANSION) -> DataFrame:
    """Replace each secret in the ``text`` column with ``PLACEHOLDER``.

    Spans that couldn't be fully decoded might contain a secret, so they are redacted too. If an
    ``n_chars`` column exists, it is updated for texts that changed. All other rows, including those
    with a null text, are left unchanged.
    """
    redact_udf = text_udf(
        docs.sparkSession, partial(_apply_to_texts, redact, max_expansion), "string"
    )
    redacted_text = redact_udf(sanitized_text())
    updates = {"text": redacted_text, "n_chars": F.length(redacted_text)}
    return docs.withColumns(
        {
            name: F.when(redacted_text != F.col("text"), value).otherwise(F.col(name))
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def scan(
    text: str, max_expansion: int = MAX_EXPANSION, whole_matches: bool = False
) -> tuple[list[tuple], bool]:
    """Return a text's secrets as (kind, start, end, encodings) and whether it was fully decoded."""
    secrets, undecoded_spans = _scan_text(text, max_expansion, whole_matches)
    return secrets, not undecoded_spans


def redact(text: str, max_expansion: int = MAX_EXPANSION) -> str:
    """Redact a text's secrets and undecoded spans. Overlapping spans share one placeholder."""
    secrets, undecoded_spans = _scan_text(text, max_expansion, whole_matches=False)
    clean_segments, position = [], 0
    for start, end in sorted(
        undecoded_spans + [(start, end) for _, start, end, _ in secrets]
    ):
        if start >= position:
            clean_segments.append(text[position:start])
        position = max(position, end)
    return PLACEHOLDER.join([*clean_segments, text[position:]])


def _scan_text(
    text: str, max_expansion: int, whole_matches: bool
) -> tuple[list[tuple], list[Span]]:
    """Return the secrets in all layers of a text and the spans that weren't fully decoded."""
    layers = DecodedLayers(text, MAX_EXPANSION_RATIO * len(text) + max_expansion)
    findings = {}
    for layer in layers:
        for kind, span in _find_plaintext_secrets(layer.text, whole_matches):
            start, end, encodings = layer.trace(*span)
            findings.setdefault(
                (start, list(SECRET_PATTERNS).index(kind), end),
                (kind, start, end, encodings),
            )
    return [findings[key] for key in sorted(findings)], layers.unfinished


def _find_plaintext_secrets(
    text: str, whole_matches: bool
) -> Iterator[tuple[str, Span]]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield kind, match.span(0 if whole_matches else pattern.groups)


def _apply_to_texts(
    function: Callable[[str, int], object], max_expansion: int, texts: pa.Array
) -> list:
    return [function(text, max_expansion) for text in texts.to_pylist()]
