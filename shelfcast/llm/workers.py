"""Run Python functions on executors over Arrow batches of texts, in size-limited slices."""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import shelfcast
from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.sources.files import Folder
from shelfcast.sources.scratch import new_scratch_path

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED_BYTES = 2**31 - 1
_LIMIT_OVERRIDE_LOCK = Lock()


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | np.ndarray | list],
    return_type: str,
    max_rows: int = SLICE_ROWS,
) -> Callable[[Column], Column]:
    """Wrap a function with one result per text as a UDF for columns like ``sanitized_text()``."""
    prepare_workers(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _iter_slices(texts, max_rows):
                yield pa.array(func(texts[row_slice].cast(pa.string())), arrow_type)

    return F.arrow_udf(process_batches, data_type)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array, pa.RecordBatch], dict],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each slice's ``text`` column and rows, producing any number of rows."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch["text"], SLICE_ROWS):
                columns = func(
                    batch["text"][row_slice].cast(pa.string()), batch[row_slice]
                )
                yield pa.record_batch(columns, schema=arrow_schema)

    return rows.mapInArrow(process_batches, output_schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed.

    Also cap Arrow batches at a few slices, unless the session already sets a limit. Each batch is
    buffered several times during transfer to Python, outside Spark-managed memory.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    _ship_package(spark.sparkContext.applicationId)


@contextmanager
def narrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches by row count only, which suits narrow numeric rows.

    With a byte limit, Spark measures the batch after every row, which costs more than the copy.
    """
    with _LIMIT_OVERRIDE_LOCK:
        prepare_workers(spark)
        previous_limit = spark.conf.get(BATCH_BYTES_CONF)
        spark.conf.set(BATCH_BYTES_CONF, _UNLIMITED_BYTES)
        try:
            yield
        finally:
            spark.conf.set(BATCH_BYTES_CONF, previous_limit)


@lru_cache(maxsize=1)
def _ship_package(application: str) -> None:
    package_dir = Path(shelfcast.__file__).parent
    if (
        not package_dir.is_dir()
    ):  # Loaded from an archive that spark-submit has already shipped.
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    spark = SparkSession.active()
    name = f"shelfcast-{application}-{uuid4().hex}.zip"
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.create_file(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri().rstrip('/')}/{name}")


def _iter_slices(texts: pa.Array, max_rows: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``SLICE_BYTES``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop
