"""Interpolated Kneser-Ney bigram models for toxic and ordinary text, stored as Spark tables.

The models cover the full vocabulary. Bigrams back off to word continuation counts, then to stem
continuation counts, and finally to a uniform distribution. Both classes use the same backoff
weights. Each allocates the remaining probability mass by its smoothed share of every discounted
count.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns
from shelfcast.llm.intermediates import IntermediateStore, HashSplit
from shelfcast.llm.joins import skew_join_aggregate
from shelfcast.llm.vocabulary import CLASSES, bigram_key
from shelfcast.operators.reshape import union_all

DISCOUNT = 0.75
# Pseudo-count, in texts, used to smooth the toxic share towards the lower-order share.
PRIOR_TEXTS = 10
_PROBABILITIES = tuple(
    f"{level}_{name}" for level in ("p", "lower") for name in CLASSES
)


class BigramModels(NamedTuple):
    """One table per level, with ``key``, ``uses`` and probabilities ``p_toxic`` and ``p_ordinary``.

    ``lower_toxic`` and ``lower_ordinary`` are the lower-order probabilities. The probability of an
    unseen term is its lower-order probability times the ``backoff`` weight of its context.
    """

    stems: DataFrame
    words: DataFrame
    bigrams: DataFrame

    def narrowed(
        self, split: HashSplit, counts: DataFrame, bigram_filter: Column
    ) -> Self:
        """Restrict the models to one hash split, keeping the bigrams matching ``bigram_filter``.

        A split contains all bigrams of its contexts, so it can be computed independently from its
        own ``counts``.
        """
        stems, words = (
            level.where(split.holds(F.col("key"))) for level in (self.stems, self.words)
        )
        return BigramModels(
            stems, words, _build_bigram_level(counts, self.words).where(bigram_filter)
        )

    def weights(self) -> DataFrame:
        """Return a ``weight`` per ``key``: its log-likelihood ratio minus the lower-order one.

        The log-likelihood ratio of a word given its predecessor is then the sum of its stem, word
        and bigram weights. Unseen keys contribute zero.
        """
        log_ratio = F.expr(
            "ln(p_toxic / p_ordinary) - ln(lower_toxic / lower_ordinary)"
        )
        return union_all(
            level.select("key", "uses", log_ratio.alias("weight")) for level in self
        )


def count_words(
    counts: DataFrame,
    model_columns: Sequence[Mapping[str, Column]],
    intermediates: IntermediateStore,
) -> list[DataFrame]:
    """Aggregate word counts for several models in a single pass.

    Each entry of ``model_columns`` gives one model's ``toxic`` and ``ordinary`` count expressions.
    Each result has ``key``, ``stem``, the ``toxic`` count, the total count ``uses``, and the
    continuation count ``n`` (the number of distinct predecessors).
    """
    is_unigram = F.isnull("previous")

    def aggregate_counts(toxic: Column, ordinary: Column) -> Column:
        return F.struct(
            F.count_if(~is_unigram & (toxic + ordinary > 0)).alias("n"),
            F.sum(F.when(is_unigram, toxic)).alias("toxic"),
            F.sum(F.when(is_unigram, toxic + ordinary)).alias("uses"),
        )

    model_aggs = {
        f"model_{i}": aggregate_counts(**columns)
        for i, columns in enumerate(model_columns)
    }
    words = counts.groupBy(F.col("term").alias("key"))
    words = intermediates.store(
        words.agg(F.max("stem").alias("stem"), *alias_columns(model_aggs)), "words"
    )
    return [
        words.select("key", "stem", f"{name}.*").where("uses > 0")
        for name in model_aggs
    ]


def fit_bigram_models(
    counts: DataFrame, intermediates: IntermediateStore, words: DataFrame | None = None
) -> BigramModels:
    """Fit the models on ``count_terms``-style rows with ``toxic`` and ``ordinary`` counts.

    Pass a result of ``count_words`` as ``words`` to avoid recomputing the word counts.
    """
    if words is None:
        (words,) = count_words(
            counts, [{name: F.col(name) for name in CLASSES}], intermediates
        )

    stems = words.groupBy(F.col("stem").alias("key")).agg(
        F.count("*").alias("forms"),
        *(F.sum(name).alias(name) for name in ("n", "toxic", "uses")),
    )
    stems = intermediates.store(stems, "stems")
    global_stats = stems.selectExpr(
        "try_divide(sum(toxic), sum(uses))", "1 / (count(*) + 1)"
    )
    prior, uniform_prob = global_stats.first()
    base_columns = {"prior": F.lit(prior or 0.0)} | {
        f"lower_{name}": F.lit(uniform_prob) for name in CLASSES
    }
    stems = _with_unigram_probabilities(stems.withColumns(base_columns))

    # Split each stem's probability uniformly across its known words plus one unknown word.
    words = skew_join_aggregate(
        words, _as_lower_order(stems, "stem", F.col("forms") + 1), "stem"
    )
    output_columns = "key", "uses", "share", "backoff", *_PROBABILITIES
    words = intermediates.store(
        _with_unigram_probabilities(words).select(*output_columns), "continuations"
    )
    return BigramModels(stems, words, _build_bigram_level(counts, words))


def _filter_used_terms(counts: DataFrame) -> DataFrame:
    return counts.withColumn("uses", F.col("toxic") + F.col("ordinary")).where(
        "uses > 0"
    )


def _build_bigram_level(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Compute the interpolated bigram probabilities.

    A shuffle hash join builds on the words to avoid sorting the much larger bigram table.

    The context totals and the bigrams can reuse one shuffle only if they read the same rows and
    columns, so the key is added last and ``previous`` is made non-nullable.
    """
    bigrams = (
        _filter_used_terms(counts).where(F.isnotnull("previous")).fillna(0, "previous")
    )
    bigrams = bigrams.join(
        _as_lower_order(words, "term", F.lit(1)).hint("shuffle_hash"), "term"
    )
    bigrams = _with_toxic_share(bigrams).withColumn("n", F.col("uses"))
    totals = (
        bigrams.groupBy("previous").agg(*_context_total_aggs()).hint("shuffle_hash")
    )
    return _with_interpolated_probabilities(
        skew_join_aggregate(bigrams, totals, "previous")
    ).withColumn("key", bigram_key())


def _as_lower_order(level: DataFrame, join_key: str, divisor: Column) -> DataFrame:
    lower_probs = (
        (F.col(f"p_{name}") / divisor).alias(f"lower_{name}") for name in CLASSES
    )
    return level.select(
        F.col("key").alias(join_key), F.col("share").alias("prior"), *lower_probs
    )


def _with_toxic_share(rows: DataFrame) -> DataFrame:
    """Add ``share``, the observed toxic fraction shrunk towards the ``prior``.

    Topic, language and sampling noise shift nearly every word slightly, and together would outweigh
    the few informative words. To suppress this, the shift is cubed relative to its maximum.
    """
    prior, uses = F.col("prior"), F.col("uses")
    shift = (F.col("toxic") - prior * uses) / (uses + PRIOR_TEXTS)
    relative_shift = shift / F.greatest(prior, 1 - prior)
    return rows.withColumn("share", prior + shift * relative_shift * relative_shift)


def _discounted_count(class_name: str) -> Column:
    return (F.col("n") - DISCOUNT) * (
        F.col("share") if class_name == "toxic" else 1 - F.col("share")
    )


def _context_total_aggs() -> list[Column]:
    backoff = (DISCOUNT * F.count("*") / F.sum("n")).alias("backoff")
    return [
        backoff,
        *(F.sum(_discounted_count(name)).alias(f"all_{name}") for name in CLASSES),
    ]


def _with_unigram_probabilities(rows: DataFrame) -> DataFrame:
    rows = _with_toxic_share(rows)
    totals = rows.agg(*_context_total_aggs()).first().asDict()
    return _with_interpolated_probabilities(
        rows.withColumns({k: F.lit(v).cast("double") for k, v in totals.items()})
    )


def _with_interpolated_probabilities(rows: DataFrame) -> DataFrame:
    """Add per-class probabilities. A class with no training text uses the lower-order ones."""

    def interpolate(class_name: str) -> Column:
        lower_prob = F.col(f"lower_{class_name}")
        backoff = F.col("backoff")
        direct_prob = F.coalesce(
            F.try_divide(_discounted_count(class_name), F.col(f"all_{class_name}")),
            lower_prob,
        )
        return (1 - backoff) * direct_prob + backoff * lower_prob

    return rows.withColumns({f"p_{name}": interpolate(name) for name in CLASSES})
