from __future__ import annotations

import random
from itertools import combinations

import duckdb
import pytest

from creditflow.llm import queries_sql
from creditflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from creditflow.llm.queries import near_duplicate_documents
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    connected_components,
    words,
)


def brute_force_clusters(rows, width):
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    roots = connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def make_edge_case_rows():
    rng = random.Random(2)
    base = random_text(rng, 200)
    long = random_text(rng, 30_000)
    stream = words(rng, 600)
    passage = random_text(rng, 100)
    texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "É a",
        "é a",
        "a a a a a a a",
        "a a a a a",
    ]
    texts += [
        "a b c d e",
        "a b c d e f",
        "x" * 5000 + "a",
        "x" * 5000 + "b",
        long,
        replace_random_words(rng, long, 100),
    ]
    texts += [base] * 20 + [
        replace_random_words(rng, base, rng.randint(1, 14)) for _ in range(90)
    ]
    texts += [" ".join(stream[start : start + 100]) for start in range(0, 500, 10)]
    texts += [f"{passage} {random_text(rng, rng.randint(8, 30))}" for _ in range(60)]
    for size in range(1, 40):
        threshold_words = words(rng, 5 * size + 1)
        texts += [
            " ".join(threshold_words),
            " ".join(threshold_words[: 4 * size + 1 - size % 2]),
        ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(("width", "block_size"), [(2, 6), (5, 500)])
def test_clusters_match_brute_force_across_block_sizes(spark, width, block_size):
    rows = make_edge_case_rows()
    clusters_df = near_duplicates(
        documents(spark, rows), SimilarityConfig(width), block_size
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        rows, width
    )


def test_drop_near_duplicates_preserves_columns_and_null_or_duplicate_ids(spark):
    text = random_text(random.Random(3), 50)
    docs_df = documents(
        spark, [(1, text), (1, text), (2, text), (None, text), (3, None), (4, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        1,
        3,
        4,
        None,
    ]


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_report_matches_duckdb(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.NEAR_DUPLICATE_DOCUMENTS).fetchall()
    assert sorted(
        map(tuple, near_duplicate_documents(spark, sample_dir).collect())
    ) == sorted(expected)
