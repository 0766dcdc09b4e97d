"""Read input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.files import Folder
from shelfcast.sources.schemas import TableSpec
from shelfcast.sources.stored import StoredTable


def read_source(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table from ``<name>.parquet``, which may be a file or a directory.

    If a load has already written a stored table to ``data_dir``, that newer table is read instead.
    """
    stored_table = StoredTable(spark, f"{data_dir}/{spec.name}")
    if stored_table.exists():
        return stored_table.read()
    return spark.read.schema(spec.schema).parquet(f"{data_dir}/{spec.name}.parquet")


def has_source(spark: SparkSession, data_dir: str, spec: TableSpec) -> bool:
    """Return whether ``read_source`` would find the table."""
    is_loaded = StoredTable(spark, f"{data_dir}/{spec.name}").exists()
    return is_loaded or Folder(spark, data_dir).has(f"{spec.name}.parquet")


def find_source_folder(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> str | None:
    """Return the directory that contains only this table's files, or None if there is none."""
    path = f"{data_dir}/{spec.name}.parquet"
    is_loaded = StoredTable(spark, f"{data_dir}/{spec.name}").exists()
    return path if Folder(spark, path).exists() and not is_loaded else None


def read_payload_files(
    spark: SparkSession, payload_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a payload table from a directory with one fetched document per ``.json`` file.

    The fetch time is the file's modification time, and the ID is a hash of its path. Sales
    documents don't include the retailer, so they use ``retailer_id=<id>`` partition directories.
    """
    raw_df = spark.read.text(payload_dir, wholetext=True, pathGlobFilter="*.json")
    metadata_columns = {
        "payload_id": F.xxhash64("_metadata.file_path"),
        "fetched_at": F.col("_metadata.file_modification_time"),
    }
    return spec.conform(
        raw_df.withColumns(metadata_columns).withColumnRenamed("value", "body")
    )
