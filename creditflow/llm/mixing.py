"""Mix sources to target weights using hash-threshold sampling, without sorting documents.

If a source's target is 2.4 times its size, every document is emitted twice, and a third time if its hash is below
a threshold that selects 0.4 of the source's words. The threshold comes from a histogram of word counts by source and
hash prefix; only the boundary bucket, where the budget runs out, is refined with more bits until it holds one document.
All budgets use the same hash, so a smaller mix is a subset of every larger one.

A *quota* defines the sample for one source and budget: ``epochs`` full copies, plus one copy of the documents that
hash below ``threshold``. ``wanted`` is the number of words still to be selected. Quotas are stored in a DataFrame,
so they scale to high-cardinality sources such as the hosts of a web crawl.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from creditflow.llm.tasks import materialize_result, sanitize_text
from creditflow.operators.joins import join_lookup
from creditflow.operators.ordering import add_row_numbers
from creditflow.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

BROADCAST_BYTES = 2**24
_QUOTA_BYTES = 128
_HASH_BITS = 60
_BUCKET_BITS = 12
# Use decimals so that sums do not depend on aggregation order.
_WEIGHT_TYPE = "decimal(30,15)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
) -> DataFrame:
    """Compute each document's repeat count so that the word counts per source follow ``weights``.

    ``weights`` maps sources to weights (0 if absent), or is a sequence cycled over the sources in code point order,
    nulls last. Weights are rounded to 15 decimal places. A budget is a fraction of the total word count. No document
    is sampled more than ``max_repeats`` times; a source's shortfall is redistributed among the others by weight.

    Returns one row per input row and distinct budget: ``doc_id``, ``source``, ``size`` (word count, split on ASCII
    whitespace), ``budget``, ``source_size``, ``target`` and ``repeats``. A source's sampled word count is within half
    a document of its target. Sampling depends only on the ids, not on partitioning or row order.

    Null text has size 0, and null is treated as a regular source. Rows with the same source and id, including a null
    id, are sampled together. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = _materialize_sizes(docs)
    quotas = materialize_result(
        docs.sparkSession,
        "quotas",
        lambda: _compute_quotas(doc_sizes, weights, budgets, max_repeats),
    )
    repeats = _repeat_count(col("epochs"), col("threshold"))
    return _join_quotas(doc_sizes, quotas).select(
        "doc_id",
        "source",
        "size",
        "budget",
        "source_size",
        "target",
        repeats.alias("repeats"),
    )


def mix_sources(
    docs: DataFrame, weights: Weights, budget: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Repeat each row of ``docs`` according to ``plan_mix``, numbering the copies from 1 in column ``epoch``.

    If the quotas fit in ``BROADCAST_BYTES`` (about 100,000 sources), rows are sampled map-side with a broadcast join.
    Otherwise the texts are shuffled once. An existing ``epoch`` column is replaced; other columns are preserved.
    """
    quotas = materialize_result(
        docs.sparkSession,
        "quotas",
        lambda: _compute_quotas(
            _materialize_sizes(docs), weights, [budget], max_repeats
        ),
    )
    docs_with_quotas = _join_quotas(
        docs.drop("epoch"),
        quotas.select("source", struct("epochs", "threshold").alias("epoch")),
    )
    repeats = _repeat_count(col("epoch.epochs"), col("epoch.threshold"))
    return docs_with_quotas.filter(repeats > 0).withColumn(
        "epoch", explode(sequence(lit(1), repeats))
    )


def allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Return the target word count for each row of ``sources``, given its ``source_size`` and non-negative ``weight``.

    Each iteration sums the words of the capped sources and redistributes the remaining budget, until no additional
    source reaches its cap.
    """
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * max_repeats).otherwise(0)
    target = cap.cast("double")
    is_capped = cap == 0
    prev_capped_count = -1
    while True:
        total_words, capped_count, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return cap.cast("double")
        if capped_count <= prev_capped_count:
            return target
        allocation = (
            lit(float(budget * total_words - capped_words))
            * weight
            / float(uncapped_weight)
        )
        target = least(allocation, cap)
        is_capped = allocation >= cap
        prev_capped_count = capped_count


def _sampling_hash() -> Column:
    return shiftrightunsigned(xxhash64("doc_id", lit("mix")), 64 - _HASH_BITS)


def _repeat_count(epochs: Column, threshold: Column) -> Column:
    return epochs + (_sampling_hash() < threshold).cast("long")


def _materialize_sizes(docs: DataFrame) -> DataFrame:
    word_count = regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    doc_sizes = docs.select(
        "doc_id",
        col("source").cast("string"),
        word_count.alias("size"),
        _sampling_hash().alias("hash"),
    )
    return materialize(doc_sizes, "sizes")


def _compute_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per ``source``, with its ``source_size`` and ``weight``."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        weight_data = {
            "source": pa.array(list(weights), pa.string()),
            "weight": pa.array(weights.values(), pa.float64()),
        }
        weighted = join_lookup(
            sources,
            doc_sizes.sparkSession.createDataFrame(pa.table(weight_data)),
            ["source"],
        )
    else:
        numbered = add_row_numbers(
            sources.withColumn("unnamed", isnull("source")), [], ["unnamed", "source"]
        )
        weight_idx = ((col("row_no") - 1) % len(weights)).cast("int")
        weighted = numbered.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_idx)
        )
    return weighted.select(
        "source",
        "source_size",
        greatest("weight", lit(0.0)).cast(_WEIGHT_TYPE).alias("weight"),
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Return one quota per source and budget, with its final threshold."""
    sources = materialize(_compute_source_weights(doc_sizes, weights), "sources")
    targets = [
        struct(
            lit(float(budget)).alias("budget"),
            allocate_budget(sources, budget, max_repeats).alias("target"),
        )
        for budget in dict.fromkeys(budgets)
    ]
    epoch_size = greatest("source_size", lit(1))
    remainder = col("target") % epoch_size
    epochs = F.round((col("target") - remainder) / epoch_size).cast("long")
    quotas = sources.select(
        "source", "source_size", inline(array(*targets))
    ).withColumns(
        {"epochs": epochs, "wanted": remainder, "threshold": lit(0).cast("long")}
    )
    needs_refinement = col("wanted") > 0
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if quotas.filter(needs_refinement).isEmpty():
            break
        refined = _refine_thresholds(doc_sizes, quotas.filter(needs_refinement), shift)
        quotas = materialize(
            quotas.filter(~needs_refinement).unionByName(refined), "quotas"
        )
    return quotas


def _join_quotas(df: DataFrame, quotas: DataFrame) -> DataFrame:
    """Join quotas on ``source``, broadcasting them if their measured size allows; otherwise AQE handles join skew."""
    (size_bytes,) = quotas.agg(
        F.sum(zeroifnull(octet_length("source")) + _QUOTA_BYTES)
    ).first()
    lookup = broadcast(quotas) if (size_bytes or 0) <= BROADCAST_BYTES else quotas
    return join_lookup(df, lookup, {"source": col("source").cast("string")}, "inner")


def _refine_thresholds(
    doc_sizes: DataFrame, quotas: DataFrame, shift: int
) -> DataFrame:
    """Resolve the threshold bits from ``shift`` up. Zero ``wanted`` unless the boundary bucket has multiple hashes."""
    in_boundary = shiftright("hash", shift + _BUCKET_BITS) == shiftright(
        "threshold", shift + _BUCKET_BITS
    )
    histogram = (
        _join_quotas(doc_sizes, quotas)
        .filter(in_boundary)
        .groupBy(*quotas.columns, shiftright("hash", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            (F.min("hash") < F.max("hash")).alias("divisible"),
        )
    )
    words = col("words")
    remaining = col("wanted")
    is_splittable = col("divisible")
    words_before = (
        F.sum(words).over(Window.partitionBy("source", "budget").orderBy("bucket"))
        - words
    )
    boundaries = histogram.withColumn("wanted", remaining - words_before).filter(
        (remaining > 0) & (remaining <= words)
    )
    include_bucket = ~is_splittable & (2 * remaining >= words)
    updates = {
        "threshold": shiftleft(col("bucket") + include_bucket.cast("long"), shift),
        "wanted": when(is_splittable, remaining).otherwise(0.0),
    }
    return boundaries.withColumns(updates).select(*quotas.columns)
