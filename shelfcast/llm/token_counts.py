"""Count tokens per document without materializing the documents' token ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.tokenizing import Tokenizer, TokenizerFile, load_tokenizer
from shelfcast.llm.workers import map_texts, sanitized_text, text_udf
from shelfcast.sources.scratch import materialize

MAX_COMMON_LENGTH = 64
_PARTIAL_COUNTS_SCHEMA = (
    "struct<common: long, rare: array<struct<pre_token: string, frequency: long>>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row of ``docs`` (doc_id, text).

    Each distinct pre-token in the corpus is encoded once. Its token count is joined to the
    per-document pre-token frequencies, and the products are summed. Up to ``max_common`` of the
    most frequent short pre-tokens are broadcast, which also keeps hot keys out of the shuffle
    join used for the rest.

    Null and empty texts have zero bytes and zero tokens. Rows with a null or duplicate id are
    counted separately. Other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_file = spark.sparkContext.broadcast(TokenizerFile.read(tokenizer_path))
    texts_df = docs.select("doc_id", sanitized_text())

    batch_frequencies_df = map_texts(
        texts_df.select("text"),
        lambda batch, _: _count_pre_tokens(load_tokenizer(broadcast_file.value), batch),
        "pre_token string, uses long",
    )
    token_count_udf = text_udf(
        spark, lambda batch: load_tokenizer(broadcast_file.value).count(batch), "long"
    )
    frequencies_df = batch_frequencies_df.groupBy("pre_token").agg(
        F.sum("uses").alias("uses")
    )
    vocabulary_df = materialize(
        frequencies_df.withColumn("pieces", token_count_udf("pre_token")), "pre-tokens"
    )

    broadcast_counts = spark.sparkContext.broadcast(
        _collect_common_pre_tokens(vocabulary_df, max_common)
    )
    partial_counts_udf = text_udf(
        spark,
        lambda batch: _compute_partial_counts(
            load_tokenizer(broadcast_file.value), broadcast_counts.value, batch
        ),
        _PARTIAL_COUNTS_SCHEMA,
    )
    partial_counts_df = texts_df.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        partial_counts_udf("text").alias("tally"),
    )
    partial_counts_df = materialize(partial_counts_df, "tallies")

    rare_df = partial_counts_df.select("row", F.inline("tally.rare")).join(
        vocabulary_df, "pre_token"
    )
    rare_df = rare_df.groupBy("row").agg(
        F.sum(F.col("frequency") * F.col("pieces")).alias("rare")
    )
    n_tokens = F.col("tally.common") + F.coalesce("rare", F.lit(0))
    return partial_counts_df.join(rare_df, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _count_pre_tokens(tokenizer: Tokenizer, texts: pa.Array) -> dict:
    pre_tokens = tokenizer.pre_tokens(texts).values
    frequencies = np.bincount(
        pre_tokens.indices.to_numpy(), minlength=len(pre_tokens.dictionary)
    )
    return {"pre_token": pre_tokens.dictionary.cast(pa.string()), "uses": frequencies}


def _collect_common_pre_tokens(
    vocabulary_df: DataFrame, limit: int
) -> dict[bytes, int]:
    """Collect token counts for short pre-tokens in the top frequency bands that fit ``limit``."""
    short_df = vocabulary_df.where(F.octet_length("pre_token") <= MAX_COMMON_LENGTH)
    banded_df = short_df.withColumn("band", F.floor(4 * F.log2("uses")))
    band_counts = (
        banded_df.groupBy("band").count().toArrow().sort_by([("band", "descending")])
    )
    top_bands = band_counts["band"].to_numpy()[
        np.cumsum(band_counts["count"].to_numpy()) <= limit
    ]
    common_df = banded_df.where(F.col("band").isin(top_bands.tolist()))
    table = common_df.select(F.col("pre_token").cast("binary"), "pieces").toArrow()
    return dict(
        zip(table["pre_token"].to_pylist(), table["pieces"].to_pylist(), strict=True)
    )


def _compute_partial_counts(
    tokenizer: Tokenizer, common_token_counts: dict[bytes, int], texts: pa.Array
) -> pa.StructArray:
    """Return each text's token count from common pre-tokens and its rare pre-token frequencies."""
    pre_token_lists = tokenizer.pre_tokens(texts)
    dictionary = pre_token_lists.values.dictionary
    codes = pre_token_lists.values.indices.to_numpy()
    text_indices = pre_token_lists.value_parent_indices().to_numpy()
    keys = dictionary.to_numpy(zero_copy_only=False)
    token_counts = np.array(
        [common_token_counts.get(key, -1) for key in keys], np.int64
    )[codes]
    is_rare = token_counts < 0
    common_totals = np.bincount(
        text_indices[~is_rare], token_counts[~is_rare], len(texts)
    ).astype(np.int64)

    packed_pairs, frequencies = np.unique(
        (text_indices << 32 | codes)[is_rare], return_counts=True
    )
    rare_text_indices, rare_codes = np.divmod(packed_pairs, 1 << 32)
    entries = pa.StructArray.from_arrays(
        [dictionary.take(rare_codes).cast(pa.string()), frequencies],
        ["pre_token", "frequency"],
    )
    offsets = lengths_to_offsets(
        np.bincount(rare_text_indices, minlength=len(texts))
    ).astype(np.int32)
    rare_frequencies = pa.ListArray.from_arrays(offsets, entries)
    return pa.StructArray.from_arrays(
        [common_totals, rare_frequencies], ["common", "rare"]
    )
