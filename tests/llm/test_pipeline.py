"""Test the pipeline stages on a synthetic corpus with known bad records. The credential is fake."""

import pytest

import corpus_pipeline
from shelfcast.llm.queries import read_table
from shelfcast.sources.scratch import materialize
from tests.llm.corpus import random_words, replace_words, text, toxic_text, write_corpus

TOXIC_IDS = set(range(0, 200, 4))
TEXTS = {n: toxic_text(n) if n in TOXIC_IDS else text(n) for n in range(200)} | {
    200: toxic_text(200),
    201: text(1),
    202: replace_words(random_words(1, 100), {50}),
    203: f"{text(203)} {replace_words(random_words(900, 30), {7, 20})} {text(204)}",
    204: f"{text(205)} api_key = made-up-value",
    205: None,
    206: "",
}
DROPPED_IDS_BY_STAGE = {
    "toxicity": TOXIC_IDS | {200},
    "near_dedup": {201, 202, 206},
    "decontamination": {203},
}


@pytest.fixture
def data_dir(tmp_path):
    documents = {
        "doc_id": list(TEXTS),
        "text": list(TEXTS.values()),
        "lang": [None if n % 2 else "en" for n in TEXTS],
        "score": ["a clashing name"] * len(TEXTS),
        "n_chars": [
            None if content is None else len(content) for content in TEXTS.values()
        ],
    }
    labels = {"doc_id": range(200), "toxic": [int(n in TOXIC_IDS) for n in range(200)]}
    benchmark = {"item_id": [1], "text": [text(900, 30)]}
    return write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=benchmark
    )


def test_each_stage_drops_or_redacts_only_expected_rows(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    expected = {row.doc_id: row.asDict() for row in sorted(docs.collect())}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage_output = materialize(stage(spark, docs, data_dir), name)
        assert stage_output.dtypes == docs.dtypes
        expected = {
            n: row
            for n, row in expected.items()
            if n not in DROPPED_IDS_BY_STAGE.get(name, ())
        }
        if name == "secret_scan":
            redacted = f"{text(205)} api_key = [REDACTED]"
            expected[204] |= {"text": redacted, "n_chars": len(redacted)}
        assert [row.asDict() for row in sorted(stage_output.collect())] == list(
            expected.values()
        )
        docs = stage_output


def test_end_to_end_run_packs_remaining_documents(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.doc_id for row in packed) == sorted(
        set(TEXTS).difference(*DROPPED_IDS_BY_STAGE.values())
    )


def test_empty_input_produces_empty_output(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").where("false")
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    assert docs.isEmpty()
