"""Encode and parse individual records in the WARC 1.1 format (ISO 28500)."""

from collections.abc import Iterator, Mapping
from hashlib import sha256
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

# Standard profile URI for revisits whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps column names to WARC header fields. The page id is an extension field.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "digest": "WARC-Payload-Digest",
    "original_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "page_id": "WARC-Page-ID",
}
_BLANK_LINE = b"\r\n\r\n"


def encode_record(record: Mapping) -> bytes:
    """Encode a response or revisit from ``HEADER_FIELDS``, ``http_head`` and optional ``payload``.

    Whitespace, control characters and non-ASCII characters in header values are percent-encoded.
    """
    block = record["http_head"] + _BLANK_LINE + (record["payload"] or b"")
    header = {
        field: quote(str(record[column]), safe=punctuation)
        for column, field in HEADER_FIELDS.items()
        if record[column] is not None
    }
    if record["record_type"] == "revisit":
        header["WARC-Profile"] = REVISIT_PROFILE
    header["WARC-Block-Digest"] = f"sha256:{sha256(block).hexdigest()}"
    header["Content-Type"] = "application/http;msgtype=response"
    header["Content-Length"] = len(block)
    lines = ["WARC/1.1", *(f"{field}: {value}" for field, value in header.items())]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's responses and revisits. Raise ``ValueError`` on a malformed record."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version_line[:40]!r}")
        header = _read_header(stream)
        length = int(header.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(
                f"the WARC record {header.get('warc-record-id')} is cut off"
            )
        record = {
            column: header.get(field.lower()) for column, field in HEADER_FIELDS.items()
        }
        http_head, _, payload = block.partition(_BLANK_LINE)
        if record["record_type"] == "response":
            yield record | {"http_head": http_head, "payload": payload}
        elif record["record_type"] == "revisit":
            yield record | {"http_head": http_head, "payload": None}


def _read_header(stream: BinaryIO) -> dict[str, str]:
    header, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            header[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            header[name] = value.strip()
    return header
