"""Cluster near-duplicate documents with bottom-k MinHash sketches.

1. A single hash function orders all shingles; a document's sketch holds its k smallest values. Documents with
   identical shingle sets are deduplicated to one representative.
2. An inverted index over the sketch values finds overlapping sketches. Each posting list is keyed by a value and
   the next two in the sketch, since a common shingle's list would otherwise hold a fixed fraction of the corpus.
   Similar documents share many posting lists, so each document can skip a few of its longest ones.
3. Posting lists with the same minimum document id (``home``) form a candidate group. Within a group, similarity is
   estimated from the bottom k of the union of two sketches, and pairs that may reach the threshold are verified
   on their full shingle sets.
4. Large groups are compared in blocks: first within each block, which already connects large clusters of near
   duplicates, then across blocks for all members outside the group's largest component. Tasks emit only spanning
   edges rather than all matching pairs.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from creditflow.llm.arrays import (
    RaggedArray,
    cut,
    distinct,
    find,
    batch_by_weight,
    concat_ranges,
    find_runs,
)
from creditflow.llm.hashing import (
    normalize_texts,
    make_translation_table,
    hash_shingles,
    hash_windows,
    hash_words,
)
from creditflow.llm.id_filters import prefilter_by_ids, exclude_ids
from creditflow.llm.tasks import (
    BATCH_BYTES,
    select_id_and_text,
    replicate_to_tiles,
    map_groups,
    map_text,
    estimate_row_bytes,
    materialize_result,
)
from creditflow.operators.graphs import find_component_roots
from creditflow.operators.joins import join_lookup
from creditflow.storage import materialize

_WORD_TRANSLATION_TABLE = make_translation_table("\t\n\v\f\r")
_VALUES_PER_LIST = 3
_TYPICAL_DOC_BYTES = 2**14
_ESTIMATE_STDDEVS = 5.5
_EMPTY_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``%.

    ``sketch_size`` is k. With the defaults, the false negative rate is about 1 in 100,000 for pairs exactly at the
    threshold, and far lower for more similar pairs. Thresholds below 70 need larger sketches.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be verified."""
        threshold = self.percent / 100
        return threshold - _ESTIMATE_STDDEVS * math.sqrt(
            threshold * (1 - threshold) / self.sketch_size
        )

    @property
    def skippable_lists(self) -> float:
        """The fraction of its posting lists a document may skip: one sixth of the expected overlap with a match."""
        return (self.percent / 100) ** _VALUES_PER_LIST / 6

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Return each text's distinct shingle hashes in ascending order."""
        sets = []
        for batch in batch_by_weight(estimate_row_bytes(texts), BATCH_BYTES):
            word_hashes = hash_words(
                normalize_texts(
                    RaggedArray.from_texts(texts[batch]), _WORD_TRANSLATION_TABLE
                )
            )
            for words, shingles in zip(
                word_hashes, hash_shingles(word_hashes, self.shingle_words)
            ):
                is_short = 0 < len(words) < self.shingle_words
                sets.append(
                    distinct(
                        (
                            hash_windows(words, len(words)) if is_short else shingles
                        ).view(np.int64)
                    )
                )
        return RaggedArray.from_lengths(
            np.concatenate(sets), np.array([len(values) for values in sets])
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        sets = self.shingle_sets(texts)
        digests = pa.array(
            [hashlib.sha256(values).digest()[:16] for values in sets], pa.binary()
        )
        sketches = cut(
            sets.values, sets.starts, np.minimum(sets.lengths, self.sketch_size)
        ).to_lists()
        return pa.StructArray.from_arrays(
            [sets.lengths, digests, sketches], ["n_shingles", "digest", "sketch"]
        )

    def link_tiles(self, rows: pa.Table) -> pa.Table:
        """Return spanning edges that yield the same connected components as all similar pairs in each tile."""
        rows = rows.sort_by(
            [
                (name, "ascending")
                for name in ("home", "low", "high", "block", "component")
            ]
        )
        group_id, low, high, block = (
            rows[name].to_numpy() for name in ("home", "low", "high", "block")
        )
        comparator = _JaccardComparator(self, self.shingle_sets(rows["text"]))
        initial_component = rows["component"].to_numpy()
        component = initial_component.copy()
        for start, end in zip(*find_runs(group_id, low, high)):
            low_block_end = start + np.count_nonzero(block[start:end] == low[start])
            tile_components = component[start:end]
            for row in range(start, low_block_end):
                first = row + 1 if low[start] == high[start] else low_block_end
                matches = comparator.similar(
                    row, first + np.flatnonzero(component[first:end] != component[row])
                )
                if len(matches):
                    merged_ids = distinct(component[np.append(matches, row)])
                    tile_components[find(merged_ids, tile_components)[1]] = merged_ids[
                        0
                    ]
        return pa.table({"a": initial_component, "b": component}).filter(
            initial_component != component
        )


class _JaccardComparator:
    """Filters a shingle set's candidate matches by size, then sketch estimate, then exact Jaccard similarity."""

    def __init__(self, similarity: SimilarityConfig, sets: RaggedArray):
        self._similarity = similarity
        self._sets = sets
        self._sizes = sets.lengths
        k = similarity.sketch_size
        sketch_lengths = np.minimum(self._sizes, k)
        self._sketches = np.full((len(sets), k), _EMPTY_SENTINEL)
        self._sketches.put(
            concat_ranges(np.arange(len(sets)) * k, sketch_lengths),
            sets.values[concat_ranges(sets.starts, sketch_lengths)],
        )

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        for predicate in (
            self._sizes_allow,
            self._estimates_allow,
            self._reach_threshold,
        ):
            if len(candidates):
                candidates = candidates[predicate(row, candidates)]
        return candidates

    def _sizes_allow(self, row: int, candidates: np.ndarray) -> np.ndarray:
        size = self._sizes[row]
        candidate_sizes = self._sizes[candidates]
        return 100 * np.minimum(
            size, candidate_sizes
        ) >= self._similarity.percent * np.maximum(size, candidate_sizes)

    def _estimates_allow(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Check the estimated similarity: the fraction of the union's k smallest values present in both sketches."""
        k = self._similarity.sketch_size
        rank_in_row, is_shared = find(self._sets[row][:k], self._sketches[candidates])
        cumulative_shared = np.cumsum(is_shared, axis=1)
        rank_in_union = np.arange(k) + rank_in_row - (cumulative_shared - is_shared)
        sample_sizes = np.minimum(
            self._sizes[row] + self._sizes[candidates] - cumulative_shared[:, -1], k
        )
        return (is_shared & (rank_in_union < k)).sum(
            axis=1
        ) >= self._similarity.least_estimate * sample_sizes

    def _reach_threshold(self, row: int, candidates: np.ndarray) -> np.ndarray:
        sets = self._sets.take(candidates)
        overlap = np.add.reduceat(
            find(self._sets[row], sets.values)[1], sets.starts, dtype=np.int64
        )
        return 100 * overlap >= self._similarity.percent * (
            self._sizes[row] + self._sizes[candidates] - overlap
        )


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 500,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component)
    and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle counts as one shingle; text
    that is null or has no words has no shingles and never matches. Shingles are compared by their 64-bit hashes.

    Rows with the same id form one node. Rows with a null id never match and are kept. Other columns are ignored,
    and empty input returns no rows. ``block_size`` is the number of documents a task compares at once (a document
    over 16 KB counts as several); it does not affect the result.
    """
    texts = select_id_and_text(docs)
    return materialize_result(
        docs.sparkSession,
        "near-duplicates",
        lambda: _compute_components(texts, similarity, block_size),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest id in each near-duplicate cluster, preserving all columns."""
    return exclude_ids(docs, near_duplicates(docs, similarity).filter(~col("kept")))


def _compute_components(
    texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    sketch = map_text(
        col("text"),
        similarity.sketch,
        "n_shingles long, digest binary, sketch array<long>",
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("set")).select("doc_id", "set.*"),
        "sketches",
    )
    is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    by_shingle_set = sketches.filter(is_matchable).groupBy("digest", "n_shingles")
    representatives = by_shingle_set.agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")
    )

    doc_groups = materialize(_find_candidates(representatives, similarity), "homes")
    weighted_texts = prefilter_by_ids(texts, doc_groups).withColumn(
        "weight", ceil(octet_length("text") / _TYPICAL_DOC_BYTES)
    )
    candidates = materialize(doc_groups.join(weighted_texts, "doc_id"), "candidates")
    roots = _cluster_candidates(candidates, similarity, block_size)

    doc_nodes = join_lookup(
        sketches,
        by_shingle_set.agg(F.min("doc_id").alias("node")),
        ["digest", "n_shingles"],
    )
    component = when(is_matchable, coalesce("root", "node")).otherwise(col("doc_id"))
    return join_lookup(doc_nodes, roots, ["node"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _find_candidates(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the documents that may have a match, with the minimum ids of their posting lists in ``homes``."""
    sketch = col("sketch")

    def build_posting_key(_: Column, index: Column) -> Column:
        return xxhash64(
            *(
                sketch[(index + offset) % F.size(sketch)]
                for offset in range(_VALUES_PER_LIST)
            )
        )

    postings = representatives.select(
        "doc_id",
        "n_shingles",
        explode(transform(sketch, build_posting_key)).alias("key"),
    )
    posting_stats = postings.groupBy("key").agg(
        count("*").alias("length"), F.min("doc_id").alias("home")
    )
    doc_groups = (
        join_lookup(postings, posting_stats.filter(col("length") > 1), ["key"], "inner")
        .groupBy("doc_id", "n_shingles")
        .agg(
            sort_array(collect_list(struct("length", "key", "home")))["home"].alias(
                "homes"
            )
        )
    )
    n_skipped = floor(
        least("n_shingles", lit(similarity.sketch_size)) * similarity.skippable_lists
    ).cast("int")
    return doc_groups.filter(F.size("homes") > n_skipped).select(
        "doc_id",
        array_distinct(F.slice("homes", 1, F.size("homes") - n_skipped)).alias("homes"),
    )


def _cluster_candidates(
    candidates: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return each matched ``node`` with the ``root`` of its connected component."""

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_size)

    def assign_block(block_count: Column, salt: int = 0) -> Column:
        return pmod(xxhash64("doc_id", "home", lit(salt)), block_count)

    def find_edges(tiles: DataFrame) -> DataFrame:
        rows = tiles.select("home", "low", "high", "block", "component", "text")
        keys = ["home", "low", "high"]
        return map_groups(
            rows,
            keys,
            similarity.link_tiles,
            "a long, b long",
            lambda batch: estimate_row_bytes(batch["text"]),
        )

    members = candidates.select(
        "doc_id", "weight", "text", explode("homes").alias("home")
    )
    group_weights = members.groupBy("home").agg(F.sum("weight").alias("group_weight"))
    large_groups = materialize(
        group_weights.filter(col("group_weight") > block_size), "large-groups"
    )

    # Assign each member of a large group to two blocks so that components merge across blocks.
    n_blocks = coalesce(count_blocks(2 * col("group_weight")), lit(1))
    block_ids = array_distinct(
        array(assign_block(n_blocks), assign_block(n_blocks, salt=1))
    )
    block_members = join_lookup(members, large_groups, ["home"]).withColumn(
        "block", explode(block_ids)
    )
    roots = find_component_roots(
        find_edges(
            block_members.withColumns(
                {"low": col("block"), "high": col("block"), "component": col("doc_id")}
            )
        )
    )
    if large_groups.isEmpty():
        return roots

    large_group_members = join_lookup(
        join_lookup(members, large_groups, ["home"], "left_semi"),
        roots,
        {"node": col("doc_id")},
    )
    large_group_members = large_group_members.withColumn(
        "component", coalesce("root", "doc_id")
    )
    component_weights = large_group_members.groupBy("home", "component").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("home").agg(
        F.max(struct("weight", "component"))["component"].alias("core"),
        count_blocks(F.max("weight")).alias("core_blocks"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
    )
    n_outer_blocks = col("outer_blocks")
    in_largest_component = col("component") == col("core")
    block = when(
        in_largest_component, n_outer_blocks + assign_block(col("core_blocks"))
    ).otherwise(assign_block(n_outer_blocks))
    n_blocks_to_compare = when(in_largest_component, n_outer_blocks).otherwise(
        n_outer_blocks + col("core_blocks")
    )
    unresolved_members = join_lookup(
        large_group_members,
        materialize(group_stats.filter(n_outer_blocks > 0), "divided-groups"),
        ["home"],
        "inner",
    )
    tiles = replicate_to_tiles(
        unresolved_members.withColumn("block", block), n_blocks_to_compare
    )
    edges = materialize(find_edges(tiles), "links")
    return (
        roots
        if edges.isEmpty()
        else find_component_roots(edges.union(roots.select("node", "root")))
    )
