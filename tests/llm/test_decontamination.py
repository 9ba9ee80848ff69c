from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from creditflow.llm.arrays import RaggedArray
from creditflow.llm.decontamination import (
    ItemProbeIndex,
    drop_contaminated,
    find_leaks,
    compute_window_similarities,
)
from creditflow.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    read_parquet_rows,
    make_df,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def weigh(shingles):
    return shingles % 3 + 1


@pytest.mark.parametrize("size", [1, 21, 255])
def test_window_similarities_match_weighted_jaccard(size):
    item, text = np.split(np.random.default_rng(9).integers(0, 8, size + 200), [size])
    weights, expected = weigh(np.arange(8)), []
    for start in range(1 - size, len(text)):
        counts = [
            np.bincount(shingles, minlength=8)
            for shingles in (item, text[max(start, 0) : start + size])
        ]
        expected.append(weights @ np.minimum(*counts) / (weights @ np.maximum(*counts)))
    assert compute_window_similarities(item, text, weigh).tolist() == expected


@pytest.mark.parametrize("similarity", [0.3, 0.6, 0.8, 1.0])
def test_probe_index_finds_all_windows_meeting_threshold(monkeypatch, similarity):
    monkeypatch.setattr("creditflow.llm.decontamination._HITS_AT_ONCE", 1000)
    rng = np.random.default_rng(8)
    items, texts = (
        RaggedArray.from_lengths(
            rng.integers(0, 12, sum(range(end))), np.arange(1, end)
        )
        for end in (25, 60)
    )
    hits = ItemProbeIndex(items, weigh, similarity).search(texts)
    candidates = {
        (row, item, start)
        for row, item, first, last in hits
        for start in range(first, last + 1)
    }
    expected = {
        (row, item, offset + 1 - len(items[item]))
        for row, item in np.ndindex(len(texts), len(items))
        for offset in np.flatnonzero(
            compute_window_similarities(items[item], texts[row], weigh) >= similarity
        ).tolist()
    }
    assert expected and expected <= candidates


def brute_force_leaks(texts, items):
    """Score every window and map each leaked (doc_id, item_id) to its best window's word offset and similarity."""
    texts, items = (
        [list(pairwise(text.split())) for text in corpus] for corpus in (texts, items)
    )
    item_freq = Counter(shingle for item in items for shingle in set(item))
    leaks = {}

    def sum_idf(shingles):
        return math.fsum(
            math.log1p(len(items) / item_freq.get(shingle, 1))
            for shingle in shingles.elements()
        )

    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            if set(item).isdisjoint(text):
                continue
            for start in range(1 - len(item), len(text)):
                item_counts = Counter(item)
                window_counts = Counter(text[max(start, 0) : start + len(item)])
                similarity = round(
                    sum_idf(item_counts & window_counts)
                    / sum_idf(item_counts | window_counts),
                    12,
                )
                if (
                    similarity >= 0.6
                    and similarity > leaks.get((doc_id, item_id), (0, 0))[1]
                ):
                    leaks[doc_id, item_id] = max(start, 0), similarity
    return leaks


def copies_with_changed_words(rng):
    items = [
        random_text(rng, size)
        for size in (6, 9, 12, 16, 22, 32, 46, 64)
        for _ in range(5)
    ]
    copies = [
        replace_random_words(rng, item, n_edits)
        for item in items
        for n_edits in range(1, 6)
    ]
    return [
        f"{random_text(rng, rng.choice([0, 9]))} {copy} {random_text(rng, rng.choice([0, 9]))}"
        for copy in copies
    ], items


def texts_of_few_different_words(rng):
    items = [
        " ".join(rng.choices("abc", [6, 4, 1], k=size)) for size in range(6, 30, 2)
    ]
    return [
        " ".join(rng.choices("abcd", [12, 8, 2, 1], k=size))
        for size in range(0, 120, 3)
    ], items


@pytest.mark.parametrize(
    "corpus", [copies_with_changed_words, texts_of_few_different_words]
)
def test_leaks_match_brute_force(spark, corpus):
    # The benchmark items and their edited copies are synthetic.
    texts, items = corpus(random.Random(15))
    expected = brute_force_leaks(texts, items)
    docs = documents(spark, enumerate(texts))
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    leaks = sorted(tuple(leak) for leak in find_leaks(docs, benchmark).collect())

    assert len(leaks) == len(expected) > 100
    assert leaks == [
        (*pair, start, pytest.approx(score))
        for pair, (start, score) in sorted(expected.items())
    ]
    clean_ids = {row.doc_id for row in drop_contaminated(docs, benchmark).collect()}
    assert clean_ids == set(range(len(texts))) - {doc_id for doc_id, _ in expected}


def test_finds_exact_and_fuzzy_matches_regardless_of_shard_size(spark):
    rng = random.Random(10)
    items = [
        random_text(rng, size)
        for size in (6, 9, 14, 400, *(rng.randint(25, 70) for _ in range(96)))
    ]
    rows = [
        (i, f"{random_text(rng, 30)} {item.upper().replace(' ', ',\n')}!")
        for i, item in enumerate(items)
    ]
    rows += [
        (100 + i, f"{replace_random_words(rng, item, 1)} {random_text(rng, 50)}")
        for i, item in enumerate(items)
    ]
    rows += [
        (200 + i, f"{random_text(rng, 60)} {item[: len(item) // 3]}")
        for i, item in enumerate(items)
    ]
    rows += [(300, f"{random_text(rng, 90_000)} {items[5]}")]
    docs = documents(spark, rows)
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    leaks = sorted(find_leaks(docs, benchmark).collect())

    assert [tuple(leak) for leak in leaks if leak.doc_id < 100] == [
        (i, i, 30, 1.0) for i in range(100)
    ]
    assert (
        sum(leak.doc_id == 100 + leak.item_id and leak.similarity < 1 for leak in leaks)
        >= 90
    )
    assert [tuple(leak) for leak in leaks if leak.doc_id >= 200] == [
        (300, 5, 90_000, 1.0)
    ]
    assert (
        sorted(find_leaks(docs.repartition(2), benchmark, part_shingles=3000).collect())
        == leaks
    )


def test_ignores_phrase_shared_by_all_benchmark_items(spark):
    rng = random.Random(11)
    instruction = random_text(rng, 24)
    benchmark = make_df(
        spark,
        [(i, f"{instruction} {random_text(rng, 5)}") for i in range(50)],
        BENCHMARK_SCHEMA,
    )
    assert (
        find_leaks(
            documents(spark, [(1, f"{instruction} {random_text(rng, 5)}")]), benchmark
        ).collect()
        == []
    )


@pytest.mark.parametrize("part_shingles", [1000, 100])
def test_drops_rows_by_text_not_id_without_shuffle(
    spark, tmp_path, capsys, part_shingles
):
    rng = random.Random(12)
    items = [random_text(rng, 20) for _ in range(20)]
    clean_rows = [(doc_id, random_text(rng, 40)) for doc_id in (None, *range(19))]
    contaminated_rows = [
        (doc_id, f"{text} {item}") for (doc_id, text), item in zip(clean_rows, items)
    ]
    documents(spark, clean_rows + contaminated_rows).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    benchmark = make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(docs, benchmark, part_shingles=part_shingles)
    clean_df.explain()
    physical_plan = capsys.readouterr().out
    assert "Exchange" not in physical_plan and physical_plan.count("FileScan") == 1
    assert sorted(
        ((row.doc_id, row.text) for row in clean_df.collect()), key=repr
    ) == sorted(clean_rows, key=repr)


def test_handles_edge_case_rows_and_empty_tables(spark):
    item = "die Straße ist lang und der Weg ist weit"
    benchmark = make_df(
        spark,
        [(1, None), (2, ""), (3, "too short"), (None, item), (4, item)],
        BENCHMARK_SCHEMA,
    )
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "too short"),
            (4, item.upper()),
            (4, item),
            (None, "clean"),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and {
        row.doc_id for row in clean_df.collect()
    } == {1, 2, 3, None}
    assert (
        find_leaks(docs, benchmark.limit(0)).collect()
        == find_leaks(docs.limit(0), benchmark).collect()
        == []
    )


def test_report_flags_only_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', (text or '').casefold()))} "

    items = [
        normalize(row["text"]) for row in read_parquet_rows(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    }
    report = benchmark_leaks(spark, sample_dir).collect()
    assert {row.doc_id: row.similarity == 1 for row in report} == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert all(
        row.contaminated == (row.n_items > 0) == (row.similarity >= 0.6)
        for row in report
    )
