"""Test the Kneser-Ney models against a reference formula and the classifier on held-out texts."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.intermediates import (
    SHUFFLE_CLEANUP_CONF,
    IntermediateStore,
    Workspace,
)
from shelfcast.llm.kneser_ney import DISCOUNT, PRIOR_TEXTS, fit_bigram_models
from shelfcast.llm.text_weights import TextWeights
from shelfcast.llm.toxicity import fit_toxicity, with_toxicity, without_toxic
from shelfcast.llm.vocabulary import bigram_key, build_word_sequence
from shelfcast.llm.words import split_without_punctuation
from shelfcast.llm.workers import BATCH_BYTES_CONF, prepare_workers
from shelfcast.sources.scratch import get_scratch_root
from shelfcast.sources.writers import parquet_writer
from tests.llm.corpus import text, toxic_text

LABELS_SCHEMA = "doc_id long, toxic int"
COUNTS = [
    (0, 0, 9, 50),
    (0, 1, 4, 0),
    (1, 0, 3, 0),
    (1, 1, 1, 0),
    (0, 2, 0, 7),
    (2, 0, 0, 6),
]
# Maps each term to (stem, toxic document frequency, non-toxic document frequency).
TERMS = {0: (10, 9, 52), 1: (11, 4, 0), 2: (11, 0, 7)}
EXAMPLES = [
    (n, toxic_text(n) if n % 4 == 0 else text(n), int(n % 4 == 0)) for n in range(300)
]


def compute_reference_probabilities(level_stats: dict) -> dict:
    """Map (count, toxic, ordinary, prior, lower-order probabilities) to (share, probabilities)."""
    shares, discounted = {}, {}
    for key, (count, toxic, ordinary, prior, _) in level_stats.items():
        shift = (toxic + PRIOR_TEXTS * prior) / (toxic + ordinary + PRIOR_TEXTS) - prior
        shares[key] = prior + shift**3 / max(prior, 1 - prior) ** 2
        discounted[key] = (count - DISCOUNT) * np.array([shares[key], 1 - shares[key]])
    backoff = DISCOUNT * len(level_stats) / sum(row[0] for row in level_stats.values())
    return {
        key: (
            shares[key],
            (1 - backoff) * discounted[key] / sum(discounted.values())
            + backoff * row[4],
        )
        for key, row in level_stats.items()
    }


def predict_labels(table, examples, texts) -> list[int]:
    docs = table([row[:2] for row in examples])
    labels = [row[::2] for row in examples]
    scored = with_toxicity(
        table(enumerate(texts)), fit_toxicity(docs, table(labels, LABELS_SCHEMA))
    )
    return [row.predicted for row in sorted(scored.collect())]


@pytest.fixture(scope="module")
def bigram_models(table):
    rows = [(term, None, term, *row) for term, row in TERMS.items()]
    rows += [(100 + n, *row[:2], None, *row[2:]) for n, row in enumerate(COUNTS)]
    counts = table(
        rows, "key long, previous long, term long, stem long, toxic long, ordinary long"
    )
    return fit_bigram_models(counts, IntermediateStore(counts))


@pytest.fixture(scope="module")
def model(table):
    docs = table(
        [row[:2] for row in EXAMPLES] + [(None, "dolt"), (900, None), (901, "dolt")]
    )
    labels = [row[::2] for row in EXAMPLES] + [(900, 1), (901, None)]
    return fit_toxicity(docs, table(labels, LABELS_SCHEMA))


def test_probabilities_match_reference_formula(bigram_models):
    uniform = np.full(2, 1 / 3)
    stems = compute_reference_probabilities(
        {10: (3, 9, 52, 13 / 72, uniform), 11: (3, 4, 7, 13 / 72, uniform)}
    )
    lower_order = {
        stem: (stems[stem][0], stems[stem][1] / divisor)
        for stem, divisor in [(10, 2), (11, 3)]
    }
    context_counts = {term: sum(row[1] == term for row in COUNTS) for term in TERMS}
    words = compute_reference_probabilities(
        {t: (context_counts[t], *n, *lower_order[s]) for t, (s, *n) in TERMS.items()}
    )
    weights = {row.key: row.weight for row in bigram_models.weights().collect()}
    bigrams = bigram_models.bigrams.collect()
    assert len(bigrams) == len(COUNTS)
    for row in bigrams:
        successors = {
            b: (sum(n), *n, *words[b]) for a, b, *n in COUNTS if a == row.previous
        }
        toxic, ordinary = compute_reference_probabilities(successors)[row.term][1]
        np.testing.assert_allclose([row.p_toxic, row.p_ordinary], [toxic, ordinary])
        unigram_weight = weights[TERMS[row.term][0]] + weights[row.term]
        assert unigram_weight == pytest.approx(np.log(np.divide(*words[row.term][1])))
        assert unigram_weight + weights[row.key] == pytest.approx(
            np.log(toxic / ordinary)
        )


@pytest.mark.parametrize("name", ["p_toxic", "p_ordinary"])
def test_conditional_probabilities_sum_to_one(bigram_models, name):
    stems, words, bigrams = (level.collect() for level in bigram_models)
    oov_mass = stems[0].backoff / 3 + sum(row[name] / (row.forms + 1) for row in stems)
    lower_order = {row.key: row[name] for row in words} | {
        None: words[0].backoff * oov_mass
    }
    for context in bigrams:
        observed = {
            row.term: row[name] for row in bigrams if row.previous == context.previous
        }
        probs = [
            observed.get(term, context.backoff * lower_order[term])
            for term in lower_order
        ]
        np.testing.assert_allclose(sum(probs), 1)
        assert min(probs) > 0


def test_learns_toxic_phrase_from_word_order(table):
    # Synthetic data: both classes use the same words and differ only in word order.
    word_orders = ["you came back from where go", "go back where you came from"]
    phrases = [f"so now {order} at once" for order in word_orders]
    labels = [int(n % 4 == 0) for n in range(340)]
    rows = [
        (n, f"{text(n, 20)} {phrases[y]} {text(n + 500, 20)}", y)
        for n, y in enumerate(labels)
    ]
    assert (
        predict_labels(table, rows[:300], [row[1] for row in rows[300:]])
        == labels[300:]
    )


def test_rare_toxic_word_scores_between_unseen_and_frequent_words(table):
    rows = EXAMPLES + [(n, f"{text(n)} lummox", 1) for n in (400, 401)]
    docs = table([row[:2] for row in rows])
    labels = table([row[::2] for row in rows], LABELS_SCHEMA)
    texts = table(
        enumerate(f"{text(500, 30)} {word}" for word in ("unheard", "lummox", "dolt"))
    )
    unseen, rare, frequent = sorted(
        with_toxicity(texts, fit_toxicity(docs, labels)).collect()
    )
    assert unseen.score < rare.score < frequent.score


def test_learns_toxic_word_seen_in_a_single_context(table):
    def make_text(n: int) -> str:
        opening, noun = {0: ("oaf", "friend"), 4: ("well", "dolt")}.get(
            n % 8, ("well", "friend")
        )
        return f"{opening} {text(n, 20)} you are a {noun} {text(n + 500, 20)}"

    rows = [(n, make_text(n), int(n % 4 == 0)) for n in range(440)]
    _, texts, labels = zip(*rows[400:])
    assert predict_labels(table, rows[:400], texts) == list(labels)


def test_broadcast_limit_does_not_affect_scores(table):
    docs = table([r[:2] for r in EXAMPLES])
    labels = table([r[::2] for r in EXAMPLES], LABELS_SCHEMA)
    texts = [
        None,
        "",
        "?!",
        "dolt",
        "dolt",
        "numbskulls",
        text(1),
        text(1),
        toxic_text(700),
    ]
    input_df = table(
        [(*r, "x") for r in enumerate(texts)], "doc_id long, text string, score string"
    )
    baseline, *limited_models = (
        fit_toxicity(docs, labels, limit) for limit in (250_000, 400, 0)
    )
    assert baseline.ratios.all_broadcast
    for fitted in limited_models:
        assert not fitted.ratios.all_broadcast
        for transform in (with_toxicity, without_toxic):
            assert sorted(transform(input_df, fitted).collect()) == sorted(
                transform(input_df, baseline).collect()
            )
            assert transform(table([]), fitted).isEmpty()


def test_chunked_shuffle_does_not_affect_scores(table, monkeypatch):
    docs = table([r[:2] for r in EXAMPLES])
    labels = table([r[::2] for r in EXAMPLES], LABELS_SCHEMA)
    expected = sorted(with_toxicity(docs, fit_toxicity(docs, labels)).collect())
    monkeypatch.setattr("shelfcast.llm.toxicity.BYTES_PER_PART", 100)
    fitted = fit_toxicity(docs, labels, max_common=400)
    assert len(fitted.parts) == 4 and not fitted.ratios.all_broadcast
    assert sorted(with_toxicity(docs, fitted).collect()) == expected


def test_bigram_keys_match_between_spark_and_python(table):
    sequence = build_word_sequence(pa.array(["to be or not to be be to", "été"]))
    rows = zip(sequence.previous.tolist(), sequence.terms.tolist())
    actual = table(rows, "previous long, term long").select(bigram_key()).collect()
    assert [key for (key,) in actual] == sequence.bigrams.tolist()
    assert len({*sequence.bigrams, *sequence.terms}) == 8 + 5


def test_tokenizer_splits_on_unicode_whitespace_and_document_boundaries():
    spaces = [chr(code) for code in range(0x110000) if chr(code).isspace()]
    texts = [
        "skipped",
        "ab",
        "",
        "Cd",
        " … ",
        *(f"É{space}x’Y{space}" for space in spaces),
    ]
    words = split_without_punctuation(pa.array(texts)[1:])
    actual = list(
        zip(words.owners.tolist(), words.distinct.take(words.codes).to_pylist())
    )
    split_tokens = [(4 + n, word) for n in range(len(spaces)) for word in ("é", "xy")]
    assert actual == [(0, "ab"), (2, "cd"), *split_tokens]


def test_shuffle_size_is_near_eight_bytes_per_rare_key(table, setting, work_of):
    # Synthetic data: all words are unique, and those in the first text have weight 1.
    texts = [
        " ".join(f"w{n}x{position}" for position in range(2000)) for n in range(40)
    ]
    terms = build_word_sequence(pa.array(texts[:1])).terms.tolist()
    weights = table(
        [(term, 1, 1.0) for term in terms], "key long, uses long, weight double"
    )
    docs = table(enumerate(texts), "digest long, text string")
    text_weights = TextWeights([weights], Workspace(docs), max_common=0)
    with setting("spark.sql.autoBroadcastJoinThreshold", -1), work_of() as metrics:
        means = dict(text_weights.means(docs).collect())
    assert means == {n: float(n == 0) for n in range(40)}
    assert metrics.shuffled_bytes < 9.5 * 2 * 40 * 2000


def test_chunked_fit_runs_bounded_tasks_per_partition(
    table, setting, work_of, monkeypatch
):
    docs = table([r[:2] for r in EXAMPLES])
    labels = table([r[::2] for r in EXAMPLES], LABELS_SCHEMA)
    text_bytes = sum(len(row[1].encode()) for row in EXAMPLES)
    monkeypatch.setattr("shelfcast.llm.toxicity.BYTES_PER_PART", text_bytes - 1)
    with (
        setting("spark.sql.shuffle.partitions", 30),
        setting("spark.sql.adaptive.coalescePartitions.enabled", False),
        setting("spark.sql.autoBroadcastJoinThreshold", -1),
        work_of() as metrics,
    ):
        assert len(fit_toxicity(docs, labels, max_common=400).parts) == 2
    assert metrics.tasks < 55 * 30


def test_fit_cleans_up_all_intermediates_except_weights(spark, table):
    scratch = Path(get_scratch_root(spark))
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    before = set(scratch.rglob("_SUCCESS"))
    fit_toxicity(
        table([(1, "dolt"), (2, text(1))]), table([(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    (success_marker,) = set(scratch.rglob("_SUCCESS")) ^ before
    assert success_marker.parent.name.startswith("weights")
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf


def test_fit_deletes_large_intermediates_after_last_use(spark, table, monkeypatch):
    docs = table([r[:2] for r in EXAMPLES])
    labels = table([r[::2] for r in EXAMPLES], LABELS_SCHEMA)
    scratch = Path(get_scratch_root(spark))
    snapshots = []
    before = set(scratch.rglob("_SUCCESS"))

    def spy_writer(df):
        success_markers = set(scratch.rglob("_SUCCESS")) - before
        snapshots.append(
            Counter(path.parent.name.split("-")[0] for path in success_markers)
        )
        return parquet_writer(df)

    monkeypatch.setattr("shelfcast.llm.toxicity.BYTES_PER_PART", 100)
    monkeypatch.setattr("shelfcast.llm.intermediates.parquet_writer", spy_writer)
    fit_toxicity(docs, labels)
    assert max(counts["examples"] + counts["marked"] for counts in snapshots) == 1
    last_writes = [(counts["weights"], counts["bigrams"]) for counts in snapshots[-5:]]
    assert last_writes == [(0, 2), (1, 2), (2, 1), (3, 1), (4, 0)]


def test_weights_are_packed_into_few_rows_per_bucket(spark, table):
    # Synthetic data: all words are unique, and words in the same text have the same weight.
    texts = [
        " ".join(f"w{n}x{position}" for position in range(2000)) for n in range(10)
    ]
    sequence = build_word_sequence(pa.array(texts))
    rows = [
        (int(term), 1, float(n - 4.5))
        for term, n in zip(sequence.terms, sequence.owners)
    ]
    docs = table(enumerate(texts), "digest long, text string")
    scratch = Path(get_scratch_root(spark))
    before = set(scratch.rglob("_SUCCESS"))
    text_weights = TextWeights(
        [table(rows, "key long, uses long, weight double")], Workspace(docs), 0
    )
    (success_marker,) = set(scratch.rglob("_SUCCESS")) - before
    assert spark.read.parquet(str(success_marker.parent)).count() < len(rows) / 20
    assert dict(text_weights.means(docs).collect()) == {n: n - 4.5 for n in range(10)}


def test_batch_byte_limit_is_lifted_for_weights_and_restored_for_texts(
    spark, table, monkeypatch
):
    prepare_workers(spark)
    text_limit = spark.conf.get(BATCH_BYTES_CONF)
    limits = []

    def spy_writer(df):
        limits.append(spark.conf.get(BATCH_BYTES_CONF))
        return parquet_writer(df)

    monkeypatch.setattr("shelfcast.llm.intermediates.parquet_writer", spy_writer)
    weights = table([(1, 1, 1.0)], "key long, uses long, weight double")
    TextWeights([weights], Workspace(weights), 0)
    assert limits == [text_limit, str(2**31 - 1)]
    assert spark.conf.get(BATCH_BYTES_CONF) == text_limit


@pytest.mark.parametrize("max_common", [0, 100])
def test_sums_duplicate_keys_and_occurrences_across_batches(table, setting, max_common):
    texts = ["a b a b a c", "c", "b b b b", "unheard of", ""] * 3
    sequence = build_word_sequence(pa.array(["a b"]))
    (a, b), a_b = sequence.terms.tolist(), int(sequence.bigrams[1])
    rows = [(a, 1, 1.0), (a, 1, 2.0), (b, 1, 90.0), (a_b, 1, -4.5)]
    docs = table(enumerate(texts), "digest long, text string")
    weights = table(rows, "key long, uses long, weight double")
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        means = (
            TextWeights([weights], Workspace(docs), max_common).means(docs).collect()
        )
    assert dict(means) == dict(enumerate([30, 0, 90, 0, None] * 3))


def test_classifies_unseen_texts_of_varying_length(table, model):
    texts = [
        make_text(1000 + n, n)
        for n in (20, 100, 300_000)
        for make_text in (text, toxic_text)
    ]
    scored = sorted(
        with_toxicity(table(enumerate(texts)), model).drop("text").collect()
    )
    assert [row.predicted for row in scored] == [0, 1] * 3


def test_detects_trailing_and_inflected_toxic_words(table, model):
    texts = [f"{text(1, 5000)} {'DOLT, ' * 400}", f"{text(2, 20)} numbskulls"]
    assert without_toxic(table(enumerate(texts)), model).isEmpty()


def test_handles_edge_case_rows_and_column_name_collisions(table, model):
    rows = [(1, None, "x"), (2, "", "x"), (3, "?! …", None), *[(None, "dolt", "x")] * 2]
    docs = table(rows, "doc_id long, text string, score string")
    scored = with_toxicity(docs, model).collect()
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert [row.predicted for row in scored] == [0, 0, 0, 1, 1]
    assert without_toxic(docs, model).collect() == rows[:3]
    assert with_toxicity(table([]), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_scores_are_zero_without_toxic_training_examples(table, labels):
    docs = table([(1, "dolt"), (2, text(1))])
    scored = with_toxicity(docs, fit_toxicity(docs, table(labels, LABELS_SCHEMA)))
    assert [row.score for row in scored.collect()] == [0, 0]


def test_benign_passage_duplicated_in_toxic_texts_is_not_flagged(table):
    passage = " ".join(f"{n}rare" for n in range(40))
    near_duplicates = [
        (1000 + n, f"{passage} {toxic_text(n, 30)}", 1) for n in range(60)
    ]
    docs = table([row[:2] for row in EXAMPLES + near_duplicates])
    fitted = fit_toxicity(
        docs, table([row[::2] for row in EXAMPLES + near_duplicates], LABELS_SCHEMA)
    )
    assert with_toxicity(table([(1, passage)]), fitted).first().predicted == 0


def test_held_out_labels_and_duplicates_do_not_affect_scores(table):
    def fit_and_score(rows) -> list[float]:
        docs = table([row[:2] for row in rows])
        fitted = queries.fit_with_holdout(
            docs, table([row[::2] for row in rows], LABELS_SCHEMA)
        )
        return [row.score for row in with_toxicity(docs, fitted).collect()][:300]

    flipped = [
        (n, t, label ^ (zlib.crc32(b"%d" % n) % 5 == 0)) for n, t, label in EXAMPLES
    ]
    duplicates = [(n, *EXAMPLES[0][1:]) for n in range(1000, 1150)]
    assert fit_and_score(flipped + duplicates) == fit_and_score(EXAMPLES)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert len(scored) == 1000 and scored.score.between(0, 1).all()
    labels = queries.read_table(spark, sample_dir, "labels").toPandas()
    held_out = scored[scored.held_out].merge(labels)
    assert (held_out.predicted == held_out.toxic).mean() >= 0.92
    assert held_out[held_out.predicted == 1].toxic.mean() >= 0.9
