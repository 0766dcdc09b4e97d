"""Score toxicity by comparing a toxic and a non-toxic Kneser-Ney language model.

The score is the per-word log-likelihood ratio, calibrated with a logistic curve. The curve is fit
on out-of-fold ratios: each of two training folds is scored by models trained on the other.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.llm.calibration import LogisticCurve, fit_logistic_curve
from shelfcast.llm.intermediates import (
    IntermediateStore,
    HashSplit,
    Workspace,
    make_hash_splits,
    short_lived_shuffles,
)
from shelfcast.llm.joins import BloomFilter, bloom_filter_join, skew_join_aggregate
from shelfcast.llm.kneser_ney import count_words, fit_bigram_models
from shelfcast.llm.text_weights import TextWeights
from shelfcast.llm.vocabulary import (
    CLASSES,
    USE_KINDS,
    count_terms,
    mark_duplicate_passages,
)
from shelfcast.llm.workers import sanitized_text
from shelfcast.operators.reshape import union_all
from shelfcast.sources.scratch import materialize

REJECT_THRESHOLD = 0.5
# Shuffled words take many times the space of their texts, so large shuffles run in hash splits, one
# per BYTES_PER_PART of training text. Each split rescans its input, so their number is capped.
BYTES_PER_PART, MAX_PARTS = 12 << 20, 4
# For calibration, ratios are clipped to this limit and binned by this step, giving 10,001 bins.
_RATIO_STEP, _RATIO_LIMIT = 0.001, 5


@dataclass(frozen=True)
class ToxicityModel:
    """Language model log-likelihood ratios and the curve that calibrates them to probabilities."""

    ratios: TextWeights
    curve: LogisticCurve
    tables: Workspace
    parts: Sequence[HashSplit]

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return the ``digest`` and ``score`` of each distinct text."""
        texts_df = docs.select(_text_digest().alias("digest"), sanitized_text())
        split_dfs = (
            texts_df.where(split.holds(F.col("digest"))) for split in self.parts
        )
        with short_lived_shuffles(docs.sparkSession):
            means_df = self.tables.store_parts(
                map(self.ratios.means, split_dfs), "ratios"
            )
        return means_df.select("digest", self.probability(F.col("mean")).alias("score"))

    def probability(self, ratio: Column) -> Column:
        """Convert a log-likelihood ratio to a toxicity probability; a null ratio gives 0."""
        logit = self.curve.slope * ratio + self.curve.intercept
        return F.coalesce((1 + F.tanh(logit / 2)) / 2, F.lit(0.0))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_common: int = 250_000
) -> ToxicityModel:
    """Fit a model on all ``docs`` (doc_id, text) that have a row in ``labels`` (doc_id, toxic).

    Null ids and labels other than 0 and 1 are ignored. Texts are deduplicated and count as toxic if
    any duplicate is labeled toxic. If there are no toxic examples, all scores are 0.

    The model keeps every word and bigram. Up to ``max_common`` of the most frequent are broadcast
    and the rest use a shuffle join, so ``max_common`` does not affect the scores.
    """
    spark = docs.sparkSession
    model_workspace = Workspace(labels)
    count_exprs = {
        folds: {
            name: sum(F.col(f"{name}_{fold}") for fold in folds) for name in CLASSES
        }
        for folds in ((0,), (1,), (0, 1))
    }

    def fit_weights(
        folds: tuple,
        fit_splits: Sequence[HashSplit],
        row_filter: Column,
        workspace: Workspace,
    ) -> TextWeights:
        fold_count_dfs = [df.withColumns(count_exprs[folds]) for df in count_dfs]

        def generate_weights() -> Iterator[DataFrame]:
            for index, counts_df in enumerate(fold_count_dfs):
                for split in fit_splits[index :: len(fold_count_dfs)]:
                    split_df = counts_df.where(split.holds(F.col("previous")))
                    yield models.narrowed(split, split_df, row_filter).weights()
                # The final model is fit last, so the counts can be released to free space for its weights.
                if workspace is model_workspace:
                    count_cleanups[index].close()

        with temp_workspace.temporary() as levels_workspace:
            models = fit_bigram_models(
                union_all(fold_count_dfs), levels_workspace, word_counts[folds]
            )
            return TextWeights(generate_weights(), workspace, max_common)

    def count_bigrams(split: HashSplit) -> DataFrame:
        workspace = count_cleanups[split.number].enter_context(
            temp_workspace.temporary()
        )
        return workspace.store(count_terms(examples_df, text_bytes, split), "bigrams")

    def score_out_of_fold(fold: int) -> DataFrame:
        occurs_in_fold = sum(F.col(f"{name}_{fold}") for name in USE_KINDS) > 0
        with temp_workspace.temporary() as workspace:
            other_fold_weights = fit_weights(
                (1 - fold,), coarse_splits, occurs_in_fold, workspace
            )
            return temp_workspace.store(
                other_fold_weights.means(examples_df.where(F.col("half") == fold)),
                "ratios",
            )

    with short_lived_shuffles(
        spark
    ), model_workspace.temporary() as temp_workspace, ExitStack() as stack:
        with temp_workspace.temporary() as examples_workspace:
            with examples_workspace.temporary() as staging:
                examples_df = staging.store(
                    _build_training_examples(docs, labels, staging), "examples"
                )
                text_bytes = (
                    examples_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
                )
                examples_df = examples_workspace.store(
                    mark_duplicate_passages(examples_df, text_bytes, staging), "marked"
                )
            splits, coarse_splits = _parts(text_bytes)
            count_cleanups = [stack.enter_context(ExitStack()) for _ in coarse_splits]
            count_dfs = [count_bigrams(split) for split in coarse_splits]
            word_counts = count_words(
                union_all(count_dfs), list(count_exprs.values()), temp_workspace
            )
            word_counts = dict(zip(count_exprs, word_counts))
            jobs = [partial(score_out_of_fold, fold) for fold in (0, 1)]
            mean_dfs = (
                run_concurrently(spark, *jobs)
                if len(splits) == 1
                else [job() for job in jobs]
            )
            curve = _fit_calibration_curve(examples_df, union_all(mean_dfs))
        return ToxicityModel(
            fit_weights((0, 1), splits, F.lit(True), model_workspace),
            curve,
            model_workspace,
            splits,
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (0 or 1) columns, replacing any with the same names.

    The score is the probability that the whole text is toxic; 0 if it is null or has no words.
    """
    if model.ratios.all_broadcast:
        scored_df = docs.withColumn("score", _broadcast_score(model))
    else:
        join_key = _make_temp_column_name()
        score_col = _make_temp_column_name()
        text_scores_df = model.scores(docs).toDF(join_key, score_col)
        scored_df = skew_join_aggregate(
            docs.withColumn(join_key, _text_digest()), text_scores_df, join_key, "left"
        )
        scored_df = scored_df.withColumn("score", F.col(score_col)).drop(
            join_key, score_col
        )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= REJECT_THRESHOLD).cast("int")
    )


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted toxic, leaving the rest unchanged. Null and empty texts are kept."""
    if model.ratios.all_broadcast:
        return docs.where(_broadcast_score(model) < REJECT_THRESHOLD)
    join_key = _make_temp_column_name()
    toxic_df = model.scores(docs).where(F.col("score") >= REJECT_THRESHOLD)
    toxic_df = materialize(toxic_df.select(F.col("digest").alias(join_key)), "toxic")
    bloom_filter = BloomFilter(
        docs.withColumn(join_key, _text_digest()), toxic_df, join_key
    )
    return (
        bloom_filter.rejected()
        .unionByName(bloom_filter.passed().join(toxic_df, join_key, "left_anti"))
        .drop(join_key)
    )


def _broadcast_score(model: ToxicityModel) -> Column:
    return model.probability(model.ratios.broadcast_mean(sanitized_text()))


def _text_digest() -> Column:
    """Hash the raw text as the join key for its score. Sanitizing would cost more than the hash."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _make_temp_column_name() -> str:
    return f"column_{uuid4().hex}"


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, intermediates: IntermediateStore
) -> DataFrame:
    """Return each distinct labeled ``text`` with its digest, label and fold, shuffling only those texts."""
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    digests_df = docs.select(
        "doc_id", F.xxhash64(sanitized_text()).alias("digest")
    ).join(labels, "doc_id")
    deduplicated_labels_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("label")
    )
    texts_df = bloom_filter_join(
        docs.select("doc_id", sanitized_text()),
        intermediates.store(deduplicated_labels_df, "labels"),
        "doc_id",
    )
    distinct_df = texts_df.where(F.xxhash64("text") == F.col("digest")).distinct()
    return distinct_df.select(
        "digest", "text", "label", F.pmod("digest", F.lit(2)).alias("half")
    )


def _parts(text_bytes: int) -> tuple[list[HashSplit], list[HashSplit]]:
    """Return hash splits for the full model, and coarse splits covering two each for smaller shuffles.

    Each split runs as a multi-stage job, and tracking its plans and tasks consumes memory.
    """
    coarse_splits = make_hash_splits(min(text_bytes / BYTES_PER_PART, MAX_PARTS) / 2)
    return (
        make_hash_splits(2 * len(coarse_splits) if text_bytes > BYTES_PER_PART else 1),
        coarse_splits,
    )


def _fit_calibration_curve(
    examples_df: DataFrame, means_df: DataFrame
) -> LogisticCurve:
    """Fit the logistic calibration curve to a histogram of out-of-fold ratios."""
    scored_df = means_df.dropna().join(examples_df.select("digest", "label"), "digest")
    clipped_ratio = F.greatest(
        F.least("mean", F.lit(_RATIO_LIMIT)), F.lit(-_RATIO_LIMIT)
    )
    histogram_df = scored_df.groupBy(
        F.rint(clipped_ratio / _RATIO_STEP).cast("long").alias("step")
    ).agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0))
    bins, toxic_counts, non_toxic_counts = (
        column.to_numpy() for column in histogram_df.toArrow().sort_by("step").columns
    )
    return fit_logistic_curve(bins * _RATIO_STEP, toxic_counts, non_toxic_counts)
