"""Write WARC archives with deduplicated payloads, and read and restore their records.

Record DataFrames have the columns of ``RECORD_SCHEMA``. A revisit record has no payload; its
``original_`` columns reference the response that stores it.
"""

import gzip
import io
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.joins import BloomFilter, skew_join_aggregate
from shelfcast.llm.warc_format import HEADER_FIELDS, encode_record, parse_records
from shelfcast.llm.workers import (
    SLICE_BYTES,
    SLICE_ROWS,
    prepare_workers,
    sanitized_text,
)
from shelfcast.sources.files import Folder
from shelfcast.sources.scratch import materialize

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_FIELDS, pa.string())
    | {"http_head": pa.binary(), "payload": pa.binary()}
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_GZIP_LEVEL = 3


def build_response_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    """Build a response record per row of ``pages`` (page_id, url, html). ``fetched_at`` is in UTC.

    Null HTML becomes an empty payload and a null URL ``about:blank``. Other columns are ignored.
    """
    payload = sanitized_text("html").cast("binary")
    return pages.select(
        "page_id",
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.concat(F.lit(_HTTP_HEAD), F.octet_length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def deduplicate(responses: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Regenerate WARC headers and convert records with duplicate payloads to revisits.

    Among records with an identical payload of at least ``min_bytes``, the one with the smallest
    ``page_id`` remains a response. Null ids sort last, and date and url break ties. Rows that match
    on all of these are treated identically and get the same record id.

    Only headers are grouped by digest. A Bloom filter limits payload shuffles to likely duplicates.
    """
    records = responses.select("page_id", "url", "date", "http_head", "payload")
    records = records.withColumn(
        "digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))
    )
    records = records.withColumn(
        "record_id", _name_based_uuid("page_id", "url", "date", "digest")
    )
    header = F.struct(F.col("page_id").isNull(), "page_id", "date", "url", "record_id")
    digest_groups = (
        records.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(header).alias("original"), F.count("*").alias("copies"))
    )
    originals = materialize(
        digest_groups.where("copies > 1").drop("copies"), "originals"
    )

    bloom_filter = BloomFilter(records, originals, "digest")
    candidates = bloom_filter.passed().join(originals, "digest", "left")
    records = candidates.unionByName(bloom_filter.rejected(), allowMissingColumns=True)
    is_revisit = F.col("original.record_id") != F.col("record_id")
    return records.withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "original_id": F.when(is_revisit, F.col("original.record_id")),
            "original_url": F.when(is_revisit, F.col("original.url")),
            "original_date": F.when(is_revisit, F.col("original.date")),
            "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
        }
    ).select(*RECORD_SCHEMA.names)


def resolve_revisits(
    records: DataFrame, inherited: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill the ``inherited`` columns of each revisit from a response with the same ``digest``.

    ``refers_to`` is that response's ``page_id`` (the smallest if several match) and is null for
    responses. Revisits with no matching response are kept, with nulls in these columns.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    records = records.drop("refers_to")
    responses = records.where(~is_revisit)
    revisits = records.where(is_revisit)
    original = F.min(F.struct(F.col("page_id").isNull(), "page_id", *inherited))
    candidates = BloomFilter(responses, revisits, "digest").passed()
    originals = candidates.groupBy("digest").agg(original.alias("refers_to"))
    revisits = skew_join_aggregate(revisits, originals, "digest", "left")
    inherited_columns = {name: F.col("refers_to")[name] for name in inherited}
    revisits = revisits.withColumns(
        inherited_columns | {"refers_to": F.col("refers_to.page_id")}
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def write_archives(records: DataFrame, path: str) -> int:
    """Write one ``.warc.gz`` file per partition to a new folder and return the record count.

    Each record is compressed separately, as WARC tools expect. Files are renamed into place only
    when complete, so a retried task overwrites its output instead of duplicating it.
    """
    folder = Folder(records.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} isn't empty")
    folder.create()
    uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch, record_count = next(batches, None), 0
        if first_batch is None:
            return
        with _open_atomic_writer(
            uri, f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        ) as file:
            for batch in chain([first_batch], batches):
                for start in range(0, len(batch), 64):
                    for record in batch.slice(start, 64).to_pylist():
                        file.write(
                            gzip.compress(encode_record(record), _GZIP_LEVEL, mtime=0)
                        )
                record_count += len(batch)
        yield pa.record_batch({"records": [record_count]})

    prepare_workers(records.sparkSession)
    counts = records.select(*RECORD_SCHEMA.names).mapInArrow(
        write_partition, "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from all ``.warc`` and ``.warc.gz`` files in a folder.

    Files are streamed, so they can be any size. ``page_id`` is null for records without one.
    """
    prepare_workers(spark)
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    records = files.select("_metadata.file_path").mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_stream(path) as stream:
            for record in parse_records(io.BufferedReader(stream, SLICE_BYTES)):
                records.append(record)
                buffered_bytes += len(record["payload"] or b"")
                if buffered_bytes >= SLICE_BYTES or len(records) >= SLICE_ROWS:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


@contextmanager
def _open_atomic_writer(folder_uri: str, name: str) -> Iterator[BinaryIO]:
    """Yield a stream to a hidden temporary file, and rename the file to ``name`` on success."""
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def _name_based_uuid(*columns: str) -> Column:
    """Build a name-based (version 3) UUID, so record ids are stable across task retries."""
    hex_digest = F.md5(F.concat_ws(" ", *columns))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
