"""Shuffle large numbers of small entries as packed arrays, with one row per batch and hash bucket.

Shuffling an entry such as a word as its own row takes several times its size, and far more time
than processing it. Spark also serializes arrays to and from Python element by element, whereas it
copies a binary value in a single operation.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from shelfcast.llm.arrays import from_byte_buffers, lengths_to_offsets, to_byte_buffers

ENTRIES_PER_BUCKET = 400_000


def bucket_count(spark: SparkSession, num_entries: float) -> int:
    """Return enough buckets for each to fit in worker memory, and at least one per shuffle partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, ceil(num_entries / ENTRIES_PER_BUCKET))


class EntrySchema:
    """The NumPy dtype of each entry column, and the Spark ``schema`` of the packed rows."""

    def __init__(self, **dtypes: type) -> None:
        self.types = {name: np.dtype(dtype) for name, dtype in dtypes.items()}
        self.schema = "bucket long" + "".join(f", {name} binary" for name in dtypes)

    def deal(
        self, hashes: np.ndarray, num_buckets: int, columns: Mapping[str, np.ndarray]
    ) -> dict:
        """Hash-partition entries into one row per non-empty ``bucket``, packing columns as binary."""
        bucket_ids = (hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(
            num_buckets
        ) >> np.uint64(32)
        bucket_ids = bucket_ids.astype(np.min_scalar_type(num_buckets))
        sort_order = np.argsort(bucket_ids, kind="stable")
        bucket_sizes = np.bincount(bucket_ids)
        rows = {"bucket": np.flatnonzero(bucket_sizes)}
        offsets = lengths_to_offsets(bucket_sizes[rows["bucket"]])
        for name, dtype in self.types.items():
            values = columns[name].astype(dtype, copy=False).take(sort_order)
            rows[name] = from_byte_buffers(
                values.view(np.uint8), offsets * dtype.itemsize
            )
        return rows

    def deal_batches(
        self, hash_col: str, num_buckets: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition entries by ``hash_col``, combining batches to produce larger packed arrays."""
        entries_read = 0

        def assign_batch_group(batch: pa.RecordBatch) -> int:
            nonlocal entries_read
            entries_read += len(batch)
            return entries_read // ENTRIES_PER_BUCKET

        for _, batch_group in groupby(batches, assign_batch_group):
            entries = pa.Table.from_batches(batch_group)
            columns = {name: entries[name].to_numpy() for name in self.types}
            yield pa.record_batch(self.deal(columns[hash_col], num_buckets, columns))

    def unpack(self, rows: pa.Table | pa.RecordBatch) -> pa.Table:
        """Unpack bucket rows into one row per entry. Inverse of ``deal``."""
        rows = pa.table(rows)
        packed = {
            name: rows[name].cast(pa.binary()).combine_chunks() for name in self.types
        }
        return pa.table(
            {
                n: to_byte_buffers(column)[0].view(self.types[n])
                for n, column in packed.items()
            }
        )


def sum_by(entries: pa.Table, *keys: str) -> pa.Table:
    """Group by ``keys`` and sum all other columns."""
    value_cols = [name for name in entries.column_names if name not in keys]
    sums = entries.group_by(list(keys), use_threads=False).aggregate(
        [(n, "sum") for n in value_cols]
    )
    return sums.rename_columns({f"{name}_sum": name for name in value_cols})
