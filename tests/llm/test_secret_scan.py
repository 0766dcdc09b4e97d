"""Test detection and redaction of plaintext and encoded secrets. All credentials here are fake."""

import base64
import bz2
import gzip
import io
import lzma
import re
import zlib
from hashlib import sha256
from urllib.parse import quote, quote_plus
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import decoding, queries
from shelfcast.llm.secret_scan import redact, redact_secrets, scan, with_secrets
from tests.llm.corpus import read_texts, text, write_corpus

ACCESS = "AKIA" + "MADEUP42" * 2
HEX = "0123456789abcdef" * 2
ASSIGNMENT = b"password=made-up.value"
ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "html": lambda data: b"".join(b"&#%d;" % byte for byte in data),
    "base64": base64.b64encode,
    "url-safe": lambda data: base64.urlsafe_b64encode(b"\xff\xfe\xff" + data).rstrip(
        b"="
    ),
    "wrapped": lambda data: base64.encodebytes(b"." * 50 + data).strip(),
    "utf-16": lambda data: base64.b64encode(data.decode().encode("utf-16")),
    "gzip": lambda data: base64.b64encode(gzip.compress(data, mtime=0)),
    "zlib": lambda data: quote(zlib.compress(data)).encode(),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data, preset=0)),
    "zip": lambda data: base64.b64encode(make_zip(b"nothing here", data)),
}
SECRET_KEYWORDS = ["Token", "toKen", "ſecret", "api_key"]
FRAGMENTS = [*SECRET_KEYWORDS, "AKIA", "A1B2C3D4", "abcdef012345", *" :=\"'é\n%😀"]


def make_zip(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for index, member in enumerate(members):
            archive.writestr(ZipInfo(f"{index}.env"), member, ZIP_DEFLATED)
    return buffer.getvalue()


def find_reference_spans(content: str, group: int = 2) -> list[tuple[str, int, int]]:
    key_pattern = "password|passwd|secret|token|api_?key"
    assignments = re.finditer(
        f"(?ai)({key_pattern})[\"']? *[:=] *[\"']?([a-z0-9+/_.=-]+)", content
    )
    spans = [("assign", *m.span(group)) for m in assignments if len(m[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", content)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", content) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def expected_row(doc_id: int, content: str | None) -> tuple:
    spans = find_reference_spans(content or "", group=0)
    counts = (
        sum(kind == span[0] for span in spans) for kind in ("assign", "access", "hex")
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *counts,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_plaintext_findings_match_reference_regexes(content):
    assert [
        finding[:3] for finding in scan(content)[0] if not finding[3]
    ] == find_reference_spans(content)


@pytest.mark.parametrize("inner", ENCODERS)
@pytest.mark.parametrize("outer", ENCODERS)
def test_decodes_every_pair_of_nested_encodings(inner, outer):
    blob = ENCODERS[outer](ENCODERS[inner](ASSIGNMENT)).decode()
    findings, is_complete = scan(f"😀 see {blob} here")
    assert is_complete and {kind for kind, *_ in findings} == {"assign"}
    assert all(6 <= start < end <= 6 + len(blob) for _, start, end, _ in findings)


def test_spans_cover_only_the_encoded_secret():
    assert scan("a\nx?token%3D%61bcdef%67%26b") == ([("assign", 12, 23, ["url"])], True)
    blob = base64.b64encode(f"ab {ACCESS}X cd".encode()).decode()
    ((_, start, end, encodings),), _ = scan(quote(f"a.test/p/{blob}", safe=""))
    assert (start, end, encodings[-1]) == (13 + 4, 13 + 32, "base64")


def test_decodes_form_encoded_spaces_without_splitting_secret_at_plus():
    assert (
        redact(quote_plus("password  =  made-up.value")) == "password++%3D++[REDACTED]"
    )
    assert redact(quote_plus(quote_plus("token: made-up"))) == "token%253A%2B[REDACTED]"
    assert redact("token%3Dmade+up+value") == "token%3D[REDACTED]"


def test_detects_secrets_obfuscated_with_fullwidth_or_invisible_characters():
    fullwidth_key = "".join(chr(ord(char) + 0xFEE0) for char in ACCESS)
    assert scan(f"é {fullwidth_key} é") == ([("access", 2, 22, ["lookalike"])], True)
    assert redact("to\u200bken\xa0= made\xad-up é") == "to\u200bken\xa0= [REDACTED] é"
    assert redact("password:&nbsp;made-up") == "password:&nbsp;[REDACTED]"
    assert scan("漢字，\u3000ｗｉｄｅ：\xa0soft\xadly") == ([], True)


def test_decoding_depth_is_unlimited():
    blob = ASSIGNMENT
    for _ in range(20):
        blob = base64.b64encode(blob)
    assert [encodings for *_, encodings in scan(blob.decode())[0]] == [["base64"] * 20]


def test_decoding_terminates_on_cycle(monkeypatch):
    def reverse_text(content: str):
        yield content[::-1], lambda start, end: (0, len(content))

    monkeypatch.setattr(decoding, "_narrowed", reverse_text)
    layers = decoding.DecodedLayers("ab", budget=1000)
    assert [layer.text for layer in layers] == ["ab", "ba"]
    assert not layers.exhausted


def test_compression_bomb_is_flagged_and_plaintext_secrets_are_still_detected():
    bomb = base64.b64encode(gzip.compress(gzip.compress(b" " * 20_000_000))).decode()
    findings, is_complete = scan(f"{bomb} {ACCESS}", max_expansion=100_000)
    assert not is_complete and [kind for kind, *_ in findings] == ["access"]


@pytest.mark.parametrize("encoding", ENCODERS)
def test_detects_encoded_secret_next_to_compression_bomb(encoding):
    bomb = ENCODERS["gzip"](b" " * 2_000_000).decode()
    blob = base64.b64encode(ENCODERS[encoding](ASSIGNMENT)).decode()
    findings, is_complete = scan(f"{bomb} {blob}", max_expansion=100_000)
    assert not is_complete and {kind for kind, *_ in findings} == {"assign"}


def test_redacts_span_too_large_to_scan():
    padded = ENCODERS["gzip"](b" " * 2_000_000 + ASSIGNMENT).decode().rstrip("=")
    harmless = ENCODERS["gzip"](text(1).encode()).decode()
    assert (
        redact(f"a {padded} b {harmless}", max_expansion=100_000)
        == f"a [REDACTED] b {harmless}"
    )


def test_decoded_size_is_linear_with_many_compression_bombs():
    content = " ".join(
        [ENCODERS["gzip"](gzip.compress(b" " * 2_000_000)).decode()] * 500
    )
    layers = decoding.DecodedLayers(content, budget=100_000)
    assert sum(len(layer.text) for layer in layers) < 100_000 + 20 * len(content)
    assert len(layers.unfinished) == 500


def test_corrupt_stream_is_partially_decoded():
    truncated = gzip.compress(ASSIGNMENT + b" " + text(1, 500).encode())[:-200]
    assert len(scan(base64.b64encode(truncated).decode())[0]) == 1
    assert scan("x^2 \x1f\x8b\x08 BZh91AY&SYxx &nosuch; \\U00110000 %zz") == ([], True)


def test_detects_secret_despite_invalid_checksum():
    corrupted = gzip.compress(ASSIGNMENT, mtime=0)[:-8] + bytes(8)
    assert [kind for kind, *_ in scan(base64.b64encode(corrupted).decode())[0]] == [
        "assign"
    ]


def test_redacted_text_has_no_findings():
    content = f'token="{HEX}" é {ACCESS} {ENCODERS["gzip"](ASSIGNMENT).decode()}'
    assert redact(content).rstrip("=") == 'token="[REDACTED]" é [REDACTED] [REDACTED]'
    assert scan(redact(content)) == ([], True)


def test_handles_edge_case_rows_and_column_name_collisions(table):
    long_text = text(1, 400_000)
    schema = "doc_id long, text string, secrets int"
    rows = [(1, None), (2, ""), (None, HEX), (None, HEX), (3, f"{long_text} {HEX}")]
    docs = table([(*row, 0) for row in rows], schema)
    starts = [
        [secret.start for secret in row.secrets] for row in with_secrets(docs).collect()
    ]
    assert starts == [[], [], [0], [0], [len(long_text) + 1]]
    redacted = [row.text for row in redact_secrets(docs).collect()]
    assert redacted == [None, "", "[REDACTED]", "[REDACTED]", f"{long_text} [REDACTED]"]
    assert with_secrets(table([], schema)).isEmpty()


def test_report_counts_plaintext_secrets_and_lists_all_spans(spark, tmp_path):
    texts = [None, f"😀 secret: {HEX}", f"{ACCESS} token%3Dabcdef"]
    data_dir = write_corpus(tmp_path, documents={"doc_id": [0, 1, 2], "text": texts})
    result = sorted(queries.secret_findings(spark, data_dir).collect())
    assert [row[:5] for row in result] == [
        expected_row(*row)[:5] for row in enumerate(texts)
    ]
    spans = ["", "assign:2:42,hex:10:42", "access:0:20,assign:21:35"]
    assert [row.spans for row in result] == spans


def test_report_assignment_span_starts_at_key_name(spark, tmp_path):
    content = f"é 'API_Key' = '{ACCESS}' passwd=short"
    data_dir = write_corpus(tmp_path, documents={"doc_id": [0], "text": [content]})
    serialized_spans = "assign:3:35,access:15:35"
    (row,) = queries.secret_findings(spark, data_dir).collect()
    assert row[:6] == (
        0,
        1,
        1,
        0,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )
    assert redact(content) == "é 'API_Key' = '[REDACTED]' passwd=short"


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    result = [row[:6] for row in queries.secret_findings(spark, sample_dir).collect()]
    assert sorted(result) == sorted(
        expected_row(*row) for row in read_texts(sample_dir).items()
    )
