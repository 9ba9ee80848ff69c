from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col
from sentencepiece import SentencePieceProcessor

from creditflow.llm.queries import TOKENIZER, token_counts
from creditflow.llm.tokens import (
    PrefixTokenCounter,
    get_max_prefix_length,
    count_prefix_tokens,
    get_token_count,
)
from tests.llm.corpus import documents, random_text, read_parquet_rows

FRAGMENTS = [
    *" ▁\n\r\t\0aé中-=",
    "  ",
    "the",
    "tion",
    "in",
    "<s>",
    "<0x0A>",
    ");",
    "12",
]


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER).read_bytes()


@pytest.fixture(scope="module")
def encode(model):
    return SentencePieceProcessor(model_proto=model).encode


@pytest.fixture(scope="module")
def counter(model) -> PrefixTokenCounter:
    return PrefixTokenCounter(model)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
            "".join
        ),
        min_size=1,
    )
)
def test_prefix_counts_match_tokenizer(counter, encode, texts):
    ((_, counts),) = counter.count(pa.array(texts))
    for text, actual in zip(texts, counts, strict=True):
        assert actual.tolist() == [len(encode(text[: i + 1])) for i in range(len(text))]


def test_counts_tokens_in_edge_case_and_very_long_texts(spark, encode):
    rng = random.Random(6)
    texts = [
        None,
        "",
        " ",
        " " * 1000,
        "a" * 100_001,
        "\U0001f9ea" * 9,
        random_text(rng, 100_000),
        "same",
        "same",
    ]
    rows = [
        (None if text == "same" else doc_id, text) for doc_id, text in enumerate(texts)
    ]
    counts_df = count_prefix_tokens(documents(spark, rows).coalesce(1), TOKENIZER)
    actual = counts_df.select(
        "doc_id", "n_bytes", get_token_count(col("prefix_tokens"))
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_token_count_and_max_prefix_length_lookups_match_tokenizer(spark, encode):
    texts = [
        "",
        "\U0001f9ea",
        "An unbelievably international   understanding,\nnaïvely truncated.",
    ]
    limits = range(20)
    counts_col = col("prefix_tokens")
    result_df = count_prefix_tokens(
        documents(spark, enumerate(texts)), TOKENIZER
    ).select(
        "doc_id",
        array(*(get_token_count(counts_col, 4 * limit) for limit in limits)),
        array(*(get_max_prefix_length(counts_col, limit) for limit in limits)),
    )
    for doc_id, prefix_counts, max_lengths in result_df.collect():
        text = texts[doc_id]
        sizes = range(len(text) + 1)
        assert prefix_counts == [len(encode(text[: 4 * limit])) for limit in limits]
        assert max_lengths == [
            max(size for size in sizes if len(encode(text[:size])) <= limit)
            for limit in limits
        ]


def test_empty_table(spark):
    assert count_prefix_tokens(documents(spark, []), TOKENIZER).collect() == []


def test_sample_corpus_report_matches_tokenizer(spark, sample_dir, encode):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_parquet_rows(sample_dir, "documents")
    }
    report = token_counts(spark, sample_dir).collect()
    assert {row.doc_id: row.n_tokens for row in report} == {
        doc_id: len(encode(text)) for doc_id, text in texts.items()
    }
    for row in report:
        assert (
            row.over_limit
            == (row.n_tokens > 4096)
            == (row.n_chars_within_limit < len(texts[row.doc_id]))
        )
        assert len(encode(texts[row.doc_id][: row.n_chars_within_limit])) <= 4096
