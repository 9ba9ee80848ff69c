"""Reports that run the corpus operators with production parameters on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding, label) and ``benchmark`` (item_id, text), each as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    crc32,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from creditflow.llm.decontamination import find_leaks
from creditflow.llm.embeddings import find_near_duplicate_vectors
from creditflow.llm.extraction import extract_main_text
from creditflow.llm.language import fit_language_model
from creditflow.llm.licenses import select_best_labels, scan_licenses
from creditflow.llm.mixing import plan_mix
from creditflow.llm.near_duplicates import SimilarityConfig, near_duplicates
from creditflow.llm.repeats import deduplicate_substrings
from creditflow.llm.secret_scan import BASE_RULES, scan_secrets
from creditflow.llm.tokens import (
    get_max_prefix_length,
    count_prefix_tokens,
    get_token_count,
)
from creditflow.operators.joins import join_lookup

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the number of words removed as host-level boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_words",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.predict().alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of the base-rule spans, and all secret spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and ids, and max similarity (or 0)."""
    docs = read_table(spark, data_dir, "documents")
    leaks = (
        find_leaks(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("item_id")).alias("items"),
            F.max("similarity").alias("similarity"),
        )
    )
    return join_lookup(docs.select("doc_id"), leaks, ["doc_id"]).select(
        "doc_id",
        isnotnull("similarity").alias("contaminated"),
        zeroifnull(array_size("items")).cast("long").alias("n_items"),
        concat_ws(",", col("items").cast("array<string>")).alias("items"),
        zeroifnull("similarity").alias("similarity"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = col("size") * col("repeats")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "repeats",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context length, and how many characters fit."""
    prefix_counts = col("prefix_tokens")
    return count_prefix_tokens(
        read_table(spark, data_dir, "documents"), TOKENIZER
    ).select(
        "doc_id",
        "n_bytes",
        get_token_count(prefix_counts).alias("n_tokens"),
        (get_token_count(prefix_counts) > CONTEXT_TOKENS).alias("over_limit"),
        get_max_prefix_length(prefix_counts, CONTEXT_TOKENS)
        .cast("long")
        .alias("n_chars_within_limit"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, license labels, and highest template containment (or 0)."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(
            concat("mentions.label", select_best_labels(col("matches")))
        ).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (word-bigram Jaccard similarity >= 80%) and whether it is kept."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches (same label, cosine similarity >= 0.98), its cluster, and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document removal counts and a kept-text digest."""
    removed_bytes = aggregate(
        "removed", lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
