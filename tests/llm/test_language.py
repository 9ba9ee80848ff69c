from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from creditflow.llm.language import (
    fit_language_model,
    filter_by_language,
    make_codewords,
)
from creditflow.llm.queries import document_languages
from tests.llm.corpus import documents, read_parquet_rows, words

# One alphabet per synthetic language; some differ only slightly.
ALPHABETS = [
    "abcdef",
    "abcdeg",
    "defghi",
    "ghijkl",
    "mnopqr",
    "aeiouy",
    "абвгде",
    "一二三四五六",
]


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (5, 8), (8, 6), (100, 8)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    codewords = make_codewords(count)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(count, 1)
    ].min() >= distance


def test_classifies_multiple_languages_and_flags_ambiguous_text(spark):
    rng = random.Random(12)

    def generate_text(language, n_words=40):
        return " ".join(words(rng, n_words, ALPHABETS[language]))

    training = [(i, generate_text(i % 8), f"l{i % 8}") for i in range(400)]
    training += [
        (400, None, "silent"),
        (401, "123", "digits"),
        (402, generate_text(0), None),
        (None, generate_text(0), "l0"),
    ]
    model = fit_language_model(documents(spark, training * 2))
    assert model.languages == [f"l{language}" for language in range(8)]

    unambiguous = [(i, generate_text(i % 8).upper()) for i in range(80)] + [
        (80, generate_text(0, 100_000))
    ]
    ambiguous = [(90, None), (91, ""), (92, "12 + 7 = \u2603"), (93, "zzz xxx www")]
    docs = documents(spark, unambiguous + ambiguous)
    predictions = dict(docs.select("doc_id", model.predict()).collect())
    assert all(
        predictions[doc_id].lang_pred == f"l{doc_id % 8}" for doc_id, _ in unambiguous
    )
    assert [tuple(predictions[doc_id]) for doc_id in (90, 91, 92)] == [
        ("und", 0.0, True)
    ] * 3
    assert (
        predictions[93].ambiguous
        and predictions[93].lang_pred in model.languages
        and predictions[93].score < 0.5
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and {
        row.doc_id for row in filtered_df.collect()
    } == set(dict(unambiguous))


@pytest.mark.parametrize(
    ("training", "answer"),
    [([], ("und", 0.0, True)), ([(1, "only", "xx")], ("xx", 1.0, False))],
)
def test_handles_empty_or_single_language_training_set(spark, training, answer):
    model = fit_language_model(documents(spark, training))
    assert (
        tuple(documents(spark, [(1, "some text")]).select(model.predict()).first()[0])
        == answer
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_dir, "documents")
    }
    report = document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in report} == {
        key: zlib.crc32(b"%d" % key) % 3 == 1 for key in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        >= 0.99
    )
    assert all(0 <= row.score <= 1 for row in report)


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    relabelled = [
        (key, text, "xx" if zlib.crc32(b"%d" % key) % 3 == 1 else lang)
        for key, text, lang in rows
    ]
    documents(spark, relabelled).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        sorted(document_languages(spark, folder).collect())
        for folder in (sample_dir, str(tmp_path))
    )
    assert before == after
