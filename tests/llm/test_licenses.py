from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from creditflow.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from creditflow.llm.queries import license_report
from tests.llm.corpus import documents, random_text, read_parquet_rows


def tokenize_words(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def reference_report(doc_id, text):
    words = tokenize_words(text)
    matches = [
        (offset, label)
        for phrase, label in PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    ]
    offsets = [offset for offset, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(offsets, default=None),
        max(offsets, default=None),
        ",".join(labels),
    )


@pytest.mark.parametrize("threshold", ["0.6", "0.9"])
def test_prefilters_keep_all_blocks_meeting_threshold(spark, threshold):
    rng = random.Random(7)
    templates = [(label, set(tokenize_words(text))) for label, text in TEMPLATES]
    vocabulary = sorted({word for _, template in templates for word in template})

    def generate_block():
        template_words = [
            word
            for word in tokenize_words(rng.choice(TEMPLATES)[1])
            if rng.random() < 0.9
        ]
        block_words = (
            template_words
            + rng.sample(vocabulary, rng.randint(0, 8))
            + random_text(rng, 3).split()
        )
        return " ".join(rng.sample(block_words, len(block_words)))

    blocks = {doc_id: [generate_block() for _ in range(4)] for doc_id in range(150)}
    expected = {
        (doc_id, block_index, label, overlap)
        for doc_id, texts in blocks.items()
        for block_index, text in enumerate(texts)
        for label, template in templates
        if (overlap := len(template.intersection(tokenize_words(text))))
        >= Fraction(threshold) * len(template)
    }
    docs = documents(
        spark, [(doc_id, ".\n".join(texts)) for doc_id, texts in blocks.items()]
    )
    result = scan_licenses(docs, threshold=float(threshold)).collect()
    assert len(expected) > 200
    assert {
        (row.doc_id, *tuple(match)[:3]) for row in result for match in row.matches
    } == expected


def test_report_includes_all_mentions_and_best_label_per_block(
    spark, sample_dir, tmp_path
):
    expected_labels = {
        None: "",
        "": "",
        "MIT\n\n-- License; mit licensed, \u00c9mit license, apache license license general public": "apache,mit",
        "Licensed under CC BY-NC 4.0.\nAll rights reserved.": "all-rights-reserved,cc-by-nc",
        " * Permission is hereby granted, free of charge, to any person\n * obtaining one copy of this software": "mit",
        "All is well.\nRights matter.\n\nReserved seats": "",
        "word " * 100_000 + "\n\nGNU General Public License": "gpl",
    }
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    edge_cases = [(-1 - i, text) for i, text in enumerate(expected_labels)]
    rows += [*edge_cases, *edge_cases, (None, "mit license"), (None, "none")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = license_report(spark, str(tmp_path)).collect()
    assert sorted((tuple(row)[:6] for row in report), key=repr) == sorted(
        (reference_report(*row) for row in rows), key=repr
    )
    report_by_id = {row.doc_id: row for row in report}
    assert [report_by_id[doc_id].labels for doc_id, _ in edge_cases] == list(
        expected_labels.values()
    )
    assert (
        report_by_id[-5].score == pytest.approx(14 / 15) and report_by_id[-6].score == 0
    )


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
