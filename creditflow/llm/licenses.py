"""Detect license notices with an exact set-similarity join between text blocks and templates, using only Spark SQL.

A block matches a template if it contains a given fraction of the template's distinct words. Words on both sides are
sorted by ascending corpus frequency, and candidates are pruned with the prefix, length and positional filters of
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), which introduce no false negatives.
Words outside the template vocabulary cannot contribute to an overlap and are dropped from the blocks' word sets.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from creditflow.llm.tasks import select_id_and_text
from creditflow.operators.joins import join_lookup
from creditflow.storage import materialize

# License names that are matched as consecutive words, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, text) pairs, where the text is a sentence from the license's standard notice or a common short form.
TEMPLATES = (
    (
        "agpl",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike License"),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    (
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A newline ends a block only after a complete sentence or before a blank line, so wrapped sentences are not split.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"
_MATCHES_TYPE = (
    "array<struct<block: int, label: string, overlap: int, containment: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Scan for licenses and return ``doc_id``, ``n_words``, ``mentions`` and ``matches`` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``mentions`` lists each
    occurrence of a phrase, with the zero-based index of its first ``word`` and its ``label``. ``matches`` lists each
    ``block`` (zero-based) that contains at least ``threshold`` of a template's distinct words, with the
    template's ``label``, the ``overlap`` in words and the ``containment``. Both arrays are sorted.

    Null or empty text yields zero words and empty arrays. Rows are evaluated independently, even if ids are null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    word_sets = [(label, set(_tokenize(text))) for label, text in templates]
    if (
        not 0 < threshold <= 1
        or not word_sets
        or not all(words for _, words in word_sets)
    ):
        raise ValueError(
            "give a threshold above 0 and up to 1, and templates that have words"
        )
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))
    features = materialize(
        _extract_text_features(select_id_and_text(docs), vocabulary, phrases),
        "license-words",
    )
    blocks = features.select("row", posexplode("blocks").alias("block", "words"))

    word_counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    vocab_by_freq = sorted(vocabulary, key=lambda word: -word_counts.get(word, 0))
    matches = _similarity_join(
        blocks, word_sets, vocab_by_freq, Fraction(str(threshold))
    )
    matches_by_row = matches.groupBy("row").agg(
        array_sort(collect_set("match")).alias("matches")
    )
    return join_lookup(features.drop("blocks"), matches_by_row, ["row"]).select(
        "doc_id",
        "n_words",
        "mentions",
        coalesce("matches", array().cast(_MATCHES_TYPE)).alias("matches"),
    )


def select_best_labels(matches: Column) -> Column:
    """Return the label of each block's best match, ranked by highest containment, highest overlap, then label."""
    ranked = array_sort(
        transform(
            matches,
            lambda m: struct(m["block"], -m["containment"], -m["overlap"], m["label"]),
        )
    ).cast(
        "array<struct<block: int, containment: double, overlap: int, label: string>>"
    )

    def deduplicate_by_block(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda m, i: ~m["block"].eqNullSafe(get(ordered, i - 1)["block"])
        )

    return transform(array(ranked), deduplicate_by_block)[0]["label"]


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _extract_text_features(
    texts: DataFrame, vocabulary: list[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Compute word counts, mentions and each block's set of template words in a single pass over the texts."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    block_words = transform(
        split(lowercased, _BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(_WORD_PATTERN), 0),
    )
    tokenized = texts.select("doc_id", block_words.alias("blocks")).withColumn(
        "words", flatten("blocks")
    )
    mentions = [
        _find_mentions(col("words"), _tokenize(phrase), label)
        for phrase, label in phrases.items()
    ]
    empty_mentions = array().cast("array<struct<word: long, label: string>>")
    word_sets = transform(
        "blocks",
        lambda words: array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        ),
    )
    return tokenized.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("long").alias("n_words"),
        array_sort(concat(empty_mentions, *mentions)).alias("mentions"),
        word_sets.alias("blocks"),
    )


def _find_mentions(words: Column, phrase: list[str], label: str) -> Column:
    positions = when(
        array_contains(words, phrase[-1]), sequence(lit(0), size(words) - 1)
    ).otherwise(array())
    starts = F.filter(
        positions,
        lambda pos: (words[pos] == phrase[0])
        & (F.slice(words, pos + 1, len(phrase)) == lit(phrase)),
    )
    return transform(
        starts,
        lambda pos: struct(pos.cast("long").alias("word"), lit(label).alias("label")),
    )


def _similarity_join(
    blocks: DataFrame,
    word_sets: list[tuple[str, set[str]]],
    vocab_by_freq: list[str],
    threshold: Fraction,
) -> DataFrame:
    """Return (``row``, ``match``) pairs, possibly with duplicates. Tokens are word ranks, with 1 the most frequent."""

    def get_prefix(tokens_col: str, min_overlap: Column | int) -> Column:
        return F.slice(tokens_col, 1, size(tokens_col) - min_overlap + 1)

    rows = [
        (label, sorted(words), math.ceil(threshold * len(words)))
        for label, words in word_sets
    ]
    global_min_overlap = min(min_overlap for _, _, min_overlap in rows)
    template_cols = inline(array(*(struct(*map(lit, row)) for row in rows))).alias(
        "label", "words", "needed"
    )
    tokens = sort_array(
        transform("words", lambda word: array_position(lit(vocab_by_freq), word)),
        asc=False,
    )
    templates = (
        blocks.sparkSession.range(0, 1, 1, 1)
        .select(template_cols)
        .select("label", "needed", tokens.alias("template"))
    )
    prefix_index = broadcast(
        templates.withColumn("token", explode(get_prefix("template", col("needed"))))
    )

    block_tokens = blocks.filter(size("words") >= global_min_overlap).select(
        "row", "block", tokens.alias("tokens")
    )
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("place") >= col("needed")
    candidates = (
        block_tokens.select(
            "*",
            posexplode(get_prefix("tokens", global_min_overlap)).alias(
                "place", "token"
            ),
        )
        .join(prefix_index, "token")
        .filter(length_filter & positional_filter)
        .withColumn("overlap", size(array_intersect("tokens", "template")))
    )
    match = struct(
        "block",
        "label",
        "overlap",
        (col("overlap") / size("template")).alias("containment"),
    )
    return candidates.filter(col("overlap") >= col("needed")).select(
        "row", match.alias("match")
    )
