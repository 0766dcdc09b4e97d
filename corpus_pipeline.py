"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, regardless of their names. Text is never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import remove_contaminated
from shelfcast.llm.near_duplicates import without_near_duplicates
from shelfcast.llm.queries import fit_with_holdout, pack_documents, read_table
from shelfcast.llm.secret_scan import redact_secrets
from shelfcast.llm.toxicity import without_toxic
from shelfcast.sources.scratch import resolve_output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data in ``sf_dir``.

    Rows are classified by text only, regardless of id. Rows with null or empty text are kept.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return without_toxic(docs, fit_with_holdout(*training_tables))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster.

    Repeated rows count as duplicates, as do all null and empty texts. Rows with a null id are kept.
    """
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage, regardless of id. Null and empty texts are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``, preserving all rows and nulls."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into sequences. Null or empty text yields only the end token."""
    return pack_documents(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the sequence placement of each remaining chunk.

    Each stage's output is written as Parquet to a new directory named after the stage, then read
    back. The directories are created under ``output_dir``, or in scratch space by default.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
