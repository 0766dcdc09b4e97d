"""Run the training-data operators on a directory of corpus tables with production settings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import flag_contamination
from shelfcast.llm.html_text import with_visible_text
from shelfcast.llm.intermediates import repartition_report
from shelfcast.llm.near_duplicates import cluster_near_duplicates
from shelfcast.llm.packing import tokenize_and_chunk, pack_sequences
from shelfcast.llm.secret_scan import SECRET_PATTERNS, with_secrets
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.tokenizing import tokenizer_path
from shelfcast.llm.top_k import quantize, top_k
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from shelfcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_by_rules,
)
from shelfcast.llm.warc import (
    deduplicate,
    build_response_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from shelfcast.sources.scratch import materialize, resolve_output_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
FETCHED_AT = datetime(2025, 1, 1)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages or embeddings."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_toxicity(
        docs, fit_with_holdout(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files, read them back and return per-page metadata."""
    path = f"{resolve_output_dir(spark, output_dir)}/archives"
    responses = build_response_records(read_table(spark, data_dir, "pages"), FETCHED_AT)
    write_archives(deduplicate(responses, min_bytes=100), path)

    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_archives(spark, path).withColumns(payload_columns)
    headers = materialize(
        records.select("page_id", "record_type", "digest", *payload_columns), "headers"
    )
    resolved = resolve_revisits(headers, inherited=list(payload_columns))
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page, preserving the layout."""
    pages = with_visible_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "title", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    return repartition_report(
        flag_contamination(docs, read_table(spark, data_dir, "benchmark")), docs
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and fingerprint each document's plaintext secrets, and list the spans of all secrets.

    Spans cover the full regex match, so an assignment's span includes the variable name.
    """
    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret.encodings) == 0
    )
    return with_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            _count_secrets_of_kind(plaintext_secrets, kind).alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(_format_spans(plaintext_secrets), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
        "fully_decoded",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents exceeding the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labeled URLs."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_model(label_by_rules(pages, URL_RULES))
    )


def fit_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model, holding out the labels of a fixed 20% of ids for evaluation."""
    return fit_toxicity(docs, labels.where(~_is_held_out()))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    path = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(docs, path, SEQUENCE_TOKENS, END_ID)
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_sequences(chunks, SEQUENCE_TOKENS, key=("doc_id", "piece", "ids_crc32"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _count_secrets_of_kind(secrets: Column, kind: str) -> Column:
    return F.size(F.filter(secrets, lambda secret: secret.kind == kind)).cast("long")


def _format_spans(secrets: Column) -> Column:
    spans = F.transform(
        secrets, lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end)
    )
    return F.array_join(spans, ",")
