"""Test the WARC file format, round trips and revisit records. All pages are synthetic."""

import gzip
import io
import re
from datetime import datetime
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.warc import (
    deduplicate,
    build_response_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from shelfcast.llm.warc_format import parse_records
from tests.compare import assert_matches_sql
from tests.llm.corpus import write_corpus

PAGES_SCHEMA = "page_id long, url string, html string"
DAY = datetime(2025, 3, 1)
RECORD_LIKE_CONTENT = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5


def archive_pages(pages, path) -> int:
    return write_archives(deduplicate(build_response_records(pages, DAY)), str(path))


def test_deduplicates_only_payloads_of_at_least_100_bytes(spark, tmp_path):
    htmls = [None, "", "x" * 99, "é" * 50, "y" * 100, RECORD_LIKE_CONTENT] * 3 + [
        "hot" * 50
    ] * 300
    pages = {
        "page_id": range(len(htmls), 0, -1),
        "url": ["u"] * len(htmls),
        "html": htmls,
    }
    data_dir = write_corpus(tmp_path, pages=pages)
    actual = queries.archived_pages(spark, data_dir).toArrow()
    assert actual["record_type"].to_pylist().count("revisit") == 3 * 2 + 299
    assert_matches_sql(actual, "archived_pages", data_dir)


def test_archived_pages_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir), "archived_pages", sample_dir
    )


def test_round_trip_preserves_edge_case_payloads(spark, table, tmp_path):
    large_html = "z" * 3_000_000
    warc_like_html = RECORD_LIKE_CONTENT
    rows = [
        (1, None, large_html),
        (1, None, large_html),
        (2, "a\r\nb: c", large_html),
        (None, "n", warc_like_html),
    ]
    rows += [(3, "u", warc_like_html), (4, "u", None)]
    path = tmp_path / "with space"
    assert (
        archive_pages(
            table([(*row, 0) for row in rows], f"{PAGES_SCHEMA}, digest int"), path
        )
        == 6
    )
    records = (
        resolve_revisits(read_archives(spark, str(path))).orderBy("page_id").collect()
    )
    assert [(r.page_id, r.url, r.payload.decode(), r.refers_to) for r in records] == [
        (None, "n", warc_like_html, 3),
        (1, "about:blank", large_html, None),
        (1, "about:blank", large_html, None),
        (2, "a%0D%0Ab:%20c", large_html, 1),
        (3, "u", warc_like_html, None),
        (4, "u", "", None),
    ]


def test_revisit_record_has_own_headers_and_no_payload(table, tmp_path):
    html = "<p>same</p>" * 20
    pages = table(
        [(2, "http://b.test/", html), (1, "http://a.test/", html)], PAGES_SCHEMA
    )
    archive_pages(pages, tmp_path / "a")
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "a").iterdir()
    )
    assert content.count(html.encode()) == 1
    headers = {}
    for record in content.decode().split("WARC/1.1\r\n")[1:]:
        header, block = record.removesuffix("\r\n\r\n").split("\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.split("\r\n"))
        assert int(fields["Content-Length"]) == len(block)
        assert (
            fields["WARC-Block-Digest"]
            == f"sha256:{sha256(block.encode()).hexdigest()}"
        )
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{sha256(html.encode()).hexdigest()}"
        )
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        headers[fields["WARC-Type"]] = fields
    revisit = headers["revisit"]
    response = headers["response"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.test/"
    assert revisit["WARC-Refers-To-Date"] == "2025-03-01T00:00:00Z"


def test_deduplicates_third_party_archive(spark, tmp_path):
    def make_record(record_type: str, url: str, block: bytes) -> bytes:
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Target-URI: {url}\r\nX-Note: a\r\n b\r\n"
        return (
            f"{header}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    block = b"HTTP/1.1 404 Not Found\r\n\r\n" + bytes(range(256))
    records = [
        make_record("request", "a", b"GET /"),
        *(make_record("response", url, block) for url in "ba"),
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(records))
    write_archives(
        deduplicate(read_archives(spark, str(tmp_path))), str(tmp_path / "new")
    )
    actual = (
        resolve_revisits(read_archives(spark, str(tmp_path / "new")))
        .orderBy("url")
        .collect()
    )
    assert [row.record_type for row in actual] == ["response", "revisit"]
    assert {bytes(row.http_head + b"\r\n\r\n" + row.payload) for row in actual} == {
        block
    }


def test_unmatched_revisit_is_preserved(table):
    schema = "page_id long, record_type string, digest string, payload binary"
    assert resolve_revisits(table([(1, "revisit", "d", None)], schema)).collect() == [
        (1, "revisit", "d", None, None)
    ]


@pytest.mark.parametrize(
    "damaged", [b"<html>", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc", b"WARC/1.1"]
)
def test_malformed_record_raises_value_error(damaged):
    with pytest.raises(ValueError, match="WARC record"):
        list(parse_records(io.BytesIO(damaged)))


def test_failed_task_leaves_no_partial_archive(spark, table, output_dir):
    records = deduplicate(
        build_response_records(table([(1, "u", "a"), (2, "u", "b")], PAGES_SCHEMA), DAY)
    )
    malformed_df = records.withColumn(
        "http_head", F.when(F.col("page_id") == 1, F.col("http_head"))
    )
    with pytest.raises(PythonException):
        write_archives(malformed_df.coalesce(1), output_dir)
    assert read_archives(spark, output_dir).isEmpty()


def test_empty_input_writes_nothing_and_non_empty_dir_is_rejected(
    spark, table, output_dir
):
    assert archive_pages(table([], PAGES_SCHEMA), output_dir) == 0
    assert read_archives(spark, output_dir).isEmpty()
    Path(output_dir, "earlier.warc").touch()
    with pytest.raises(FileExistsError):
        archive_pages(table([], PAGES_SCHEMA), output_dir)
