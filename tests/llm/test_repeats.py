from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditflow.llm import bwt
from creditflow.llm.arrays import RaggedArray
from creditflow.llm.queries import repeated_substrings
from creditflow.llm.repeats import deduplicate_substrings
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    read_parquet_rows,
)


def brute_force_repeats(rows, length=50):
    """Yield (doc_id, removed spans, kept bytes) for each row by indexing every ``length``-byte window."""
    ranked = [
        (2**63 - 1 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def make_edge_case_rows():
    rng = random.Random(1)
    base = random_text(rng, 300)
    boilerplate = random_text(rng, 12)
    long = random_text(rng, 30_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 49,
        "a" * 50,
        "a" * 51,
        "ab" * 400,
        "ba" * 400,
        "\0" * 70,
        "x\0" * 5,
    ]
    texts += [
        base,
        base,
        base[:50],
        base[1:50],
        base[100:130],
        base[130:160],
        base + base,
        "\0" * 55,
    ]
    texts += [
        "é" * 40 + "ü",
        "ü" + "é" * 40 + "ö",
        long,
        long[70_001:] + "tail" + long[:9_000],
    ]
    texts += [replace_random_words(rng, base, rng.randint(1, 40)) for _ in range(30)]
    texts += [
        f"{random_text(rng, 5)} {boilerplate} {random_text(rng, 5)}" for _ in range(60)
    ]
    texts += ["".join(rng.choices("ab", weights=(12, 1), k=300)) for _ in range(20)]
    ids = rng.sample(range(-500, 500), len(texts))
    text = random_text(rng, 30)
    return [
        *zip(ids, texts),
        (900, text + text),
        (900, text + text),
        (900, text + boilerplate),
        (None, base),
        (2**62, text),
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text("ab\0é", max_size=12), min_size=1, max_size=8),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_bwt_merge_sorts_all_suffixes_and_returns_lcp_array(texts, shard_count, depth):
    strings = RaggedArray.from_texts(pa.array(texts))
    shards = [
        rows for rows in np.array_split(np.arange(len(texts)), shard_count) if len(rows)
    ]
    merged, lcp = bwt.merge([bwt.transform(strings, rows) for rows in shards], depth)

    ends = strings.offsets[strings.rows_at(merged.positions) + 1]
    prefixes = [
        strings.values[pos:end].tobytes()[:depth] if pos >= 0 else b""
        for pos, end in zip(merged.positions, ends)
    ]
    assert sorted(merged.positions) == [-1] * len(texts) + list(
        range(len(strings.values))
    )
    assert prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    if depth > strings.lengths.max():
        assert (
            merged.symbols.tolist()
            == bwt.transform(strings, np.arange(len(texts))).symbols.tolist()
        )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"slice_bytes": 20_000, "frequent": 1},
        {"length": 9, "slice_bytes": 150_000, "frequent": 5},
    ],
)
def test_deduplication_matches_brute_force_regardless_of_partitioning(spark, options):
    rows = make_edge_case_rows()
    result = deduplicate_substrings(documents(spark, rows), **options).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(rows, options.get("length", 50)), key=repr
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, "no long part of this sentence occurs in any other place")]],
)
def test_text_without_repeated_substrings_is_unchanged(spark, rows):
    result = deduplicate_substrings(documents(spark, rows)).collect()
    assert [(row.removed, bytes(row.kept)) for row in result] == [
        ([], (text or "").encode()) for _, text in rows
    ]


def test_sample_corpus_report_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    expected = []
    for doc_id, spans, kept_bytes in brute_force_repeats(rows):
        num_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                num_removed + len(kept_bytes),
                num_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(
        map(tuple, repeated_substrings(spark, sample_dir).collect())
    ) == sorted(expected)
