"""Detect benchmark items in documents using weighted Jaccard similarity over item-sized sliding windows.

A window can reach a similarity threshold only if it contains at least that fraction of the item's weight. Candidate
generation looks up item shingles in the sorted text shingles to find regions with enough matching weight within one
item length. Verification then computes the exact similarity of every window around each candidate. The filter uses
an upper bound rather than an estimate, so results match a brute-force comparison of every item with every window.
The corpus is scanned without a shuffle; benchmark items are sent to the executors in shards of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from creditflow.llm.arrays import (
    RaggedArray,
    find,
    batch_by_weight,
    concat_ranges,
    find_runs,
)
from creditflow.llm.hashing import (
    normalize_texts,
    make_translation_table,
    hash_shingles,
    hash_words,
)
from creditflow.llm.tasks import (
    BATCH_BYTES,
    select_id_and_text,
    map_text,
    estimate_row_bytes,
    sanitize_text,
)
from creditflow.storage import materialize, new_scratch_folder

SHINGLES_PER_SHARD = 100_000

_WORD_TRANSLATION_TABLE = make_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)
# Weights are fixed-point integers, so sums are exact and rounding errors cannot affect ties.
_WEIGHT_UNIT = 2**-32
_HITS_AT_ONCE = 2**18
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document window to a benchmark item.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. An item matches a window of the
    same length if their weighted Jaccard similarity over shingles of ``shingle_words`` words is at least
    ``similarity``. Shingles are weighted by inverse document frequency (IDF) across items. Windows are truncated at
    document boundaries. Items with fewer than ``min_words`` words are skipped to avoid false positives.
    """

    shingle_words: int = 2
    similarity: float = 0.6
    min_words: int = 6

    def shingles(self, texts: pa.Array) -> RaggedArray:
        lowered = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        shingles = hash_shingles(
            hash_words(
                normalize_texts(
                    RaggedArray.from_texts(lowered), _WORD_TRANSLATION_TABLE
                )
            ),
            self.shingle_words,
        )
        return RaggedArray(shingles.values.view(np.int64), shingles.offsets)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    part_shingles: int = SHINGLES_PER_SHARD,
) -> DataFrame:
    """Return one row per matching document and benchmark item.

    Each row has ``doc_id``, ``item_id``, and the ``first_word`` and ``similarity`` of the best window (the earliest,
    if tied).

    Null and empty texts never match. Items with the same words are deduplicated, keeping the smallest id. Each row of
    ``docs`` is searched independently, even if ids are null or duplicated. Other columns are ignored, and empty input
    returns no rows. The corpus is scanned once for every ``part_shingles`` shingles of the benchmark.
    """
    schema = "doc_id long, item_id long, first_word long, similarity double"
    texts = select_id_and_text(docs)
    shards = _searches(benchmark, config, part_shingles)
    return reduce(
        DataFrame.union,
        (materialize(texts.mapInArrow(shard.run, schema), "leaks") for shard in shards),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    part_shingles: int = SHINGLES_PER_SHARD,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` would flag, preserving all columns.

    Rows are filtered on their own text during the scan, so ids are ignored and the corpus is not shuffled. Between
    benchmark shards, the remaining rows are written to two alternating scratch folders.
    """
    spark = docs.sparkSession
    scratch_dir = new_scratch_folder(spark, "remaining")
    for shard_idx, shard in enumerate(_searches(benchmark, config, part_shingles)):
        if shard_idx:
            path = f"{scratch_dir}/{shard_idx % 2}"
            docs.write.mode("overwrite").parquet(path)
            docs = spark.read.schema(docs.schema).parquet(path)
        docs = docs.filter(~map_text(sanitize_text(), shard.holds_item, "boolean"))
    return docs


def _searches(
    benchmark: DataFrame, config: MatchConfig, part_shingles: int
) -> Iterator[_BenchmarkShard]:
    """Yield benchmark shards of about ``part_shingles`` shingles, lazily collecting each to the driver."""
    shingles = map_text(
        sanitize_text(), lambda texts: config.shingles(texts).to_lists(), "array<long>"
    )
    items = materialize(
        benchmark.select(col("item_id").cast("long"), shingles.alias("shingles"))
        .groupBy("shingles")
        .agg(F.min("item_id").alias("item_id")),
        "items",
    ).filter(F.size("shingles") > max(config.min_words - config.shingle_words, 0))
    item_count, total_shingles = items.agg(
        count("*"), F.sum(F.size("shingles"))
    ).first()
    num_shards = math.ceil((total_shingles or 1) / part_shingles)

    def explode_shingles(df: DataFrame) -> DataFrame:
        return df.select(explode(array_distinct("shingles")).alias("shingle"))

    shared_shingles = (
        explode_shingles(items).groupBy("shingle").count().filter(col("count") > 1)
    )
    for shard_idx in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("shingles"), lit(num_shards)) == shard_idx
        )
        frequencies = shared_shingles.join(
            explode_shingles(shard_items), "shingle", "left_semi"
        ).toArrow()
        yield _BenchmarkShard(
            config, shard_items.toArrow(), frequencies.sort_by("shingle"), item_count
        )


def compute_window_similarities(
    item: np.ndarray, text: np.ndarray, weight_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the weighted multiset Jaccard similarity between ``item`` and each window of ``text``.

    The first window starts at ``1 - len(item)``. A text shingle counts toward the intersection in every window that
    contains it, unless earlier occurrences in that window already reach its multiplicity in the item. The windows
    where it counts are consecutive, so a single prefix sum gives all intersection weights.
    """
    size = len(item)
    weights = weight_fn(text)
    order = np.argsort(text, kind="stable")
    sorted_text = text[order]
    lookback = np.arange(len(text)) - _find_equal_ranges(np.sort(item), sorted_text)[1]
    saturated_until = np.where(
        lookback >= np.searchsorted(sorted_text, sorted_text),
        order.take(lookback, mode="clip"),
        -size,
    )
    deltas = np.concatenate((np.zeros(size, np.int64), -weights))
    np.add.at(deltas, np.maximum(order, saturated_until + size), weights[order])
    intersection = np.cumsum(deltas)[:-1]
    cum_weights = _prefix_sums(np.pad(weights, size - 1))
    return intersection / (
        weight_fn(item).sum() + cum_weights[size:] - cum_weights[:-size] - intersection
    )


def _find_equal_ranges(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each value in the ascending ``sorted_keys``."""
    starts = np.searchsorted(sorted_keys, values)
    return starts, np.searchsorted(sorted_keys, values, side="right") - starts


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values)))


class ItemProbeIndex:
    """Index for finding all candidate windows that could reach ``similarity`` with any of the ``items``.

    An item's lowest-weight shingles, up to half the required overlap weight, are assumed to match everywhere.
    Only the remaining shingles (its probes) are looked up, so a common phrase does not make every item that
    contains it a candidate.
    """

    def __init__(
        self,
        items: RaggedArray,
        weight_fn: Callable[[np.ndarray], np.ndarray],
        similarity: float,
    ):
        self.items = items
        item_indices = items.row_numbers()
        weights = weight_fn(items.values)
        order = np.lexsort((items.values, weights, item_indices))
        shingles = items.values[order]
        weights = weights[order]
        cum_weights = _prefix_sums(weights)
        self._needed = (similarity * np.diff(cum_weights[items.offsets])).astype(
            np.int64
        )

        starts, ends = find_runs(item_indices, shingles)
        is_skipped = (
            cum_weights[ends] - cum_weights[items.starts[item_indices[starts]]]
            <= self._needed[item_indices[starts]] // 2
        )
        np.subtract.at(
            self._needed,
            item_indices[starts[is_skipped]],
            (cum_weights[ends] - cum_weights[starts])[is_skipped],
        )
        probes = starts[~is_skipped]
        self._shingles = shingles[probes]
        self._owners = item_indices[probes]
        self._weights = weights[probes]
        self._offsets = np.searchsorted(probes, items.offsets)

    def search(self, texts: RaggedArray) -> Iterator[list[int]]:
        """Yield candidate window ranges as ``[text index, item index, first start, last start]``.

        Ranges for the same text and item are ordered by position in the text.
        """
        order = np.argsort(texts.values)
        starts, counts = _find_equal_ranges(texts.values[order], self._shingles)
        for item_batch in batch_by_weight(
            np.diff(_prefix_sums(counts)[self._offsets]), _HITS_AT_ONCE
        ):
            probes = np.arange(
                self._offsets[item_batch.start], self._offsets[item_batch.stop]
            )
            positions = order[concat_ranges(starts[probes], counts[probes])]
            yield from self._heavy_ranges(
                texts, np.repeat(probes, counts[probes]), positions
            )

    def _heavy_ranges(
        self, texts: RaggedArray, probes: np.ndarray, positions: np.ndarray
    ) -> list[list[int]]:
        """Return the window ranges covering each hit that starts an item-length span with enough matching weight.

        The first hit in a matching window always meets this condition, so no match is missed.
        """
        keys = self._owners[probes] << 32 | positions
        order = np.argsort(keys)
        keys = keys[order]
        cum_weights = _prefix_sums(self._weights[probes[order]])
        items, positions = np.divmod(keys, 2**32)
        sizes = self.items.lengths[items]
        is_candidate = (
            cum_weights[np.searchsorted(keys, keys + sizes)] - cum_weights[:-1]
            >= self._needed[items]
        )

        items = items[is_candidate]
        sizes = sizes[is_candidate]
        rows = texts.rows_at(positions[is_candidate])
        word_offsets = positions[is_candidate] - texts.starts[rows]
        starts, ends = find_runs(
            items, rows, np.cumsum(np.diff(word_offsets, prepend=0) > sizes)
        )
        return np.column_stack(
            (
                rows[starts],
                items[starts],
                word_offsets[starts] - sizes[starts] + 1,
                word_offsets[ends - 1],
            )
        ).tolist()


@dataclass(frozen=True)
class _BenchmarkShard:
    """A shard of benchmark items with the benchmark-wide statistics needed for IDF weighting.

    ``holders`` gives the number of items containing each of the shard's shingles, omitting shingles unique to one
    item. ``item_count`` is the number of items across all shards.
    """

    matching: MatchConfig
    items: pa.Table
    holders: pa.Table
    item_count: int

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = self.items["item_id"].to_pylist()
        for batch in batches:
            for chunk in batch_by_weight(
                estimate_row_bytes(batch["text"]), BATCH_BYTES
            ):
                best_windows, doc_ids = (
                    self._best_stretches(batch["text"][chunk]),
                    batch["doc_id"][chunk].to_pylist(),
                )
                leaks = [
                    (doc_ids[row], item_ids[item], *window)
                    for (row, item), window in best_windows.items()
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(leaks, pa.struct(_LEAKS_SCHEMA))
                )

    def holds_item(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            np.isin(
                np.arange(len(texts)), [row for row, _ in self._best_stretches(texts)]
            )
        )

    @cached_property
    def _probes(self) -> ItemProbeIndex:
        """The probe index, built lazily on the executor because it is larger than the items."""
        shingle_lists = self.items["shingles"]
        items = RaggedArray.from_lengths(
            pc.list_flatten(shingle_lists).to_numpy(),
            pc.list_value_length(shingle_lists).to_numpy(),
        )
        return ItemProbeIndex(items, self._weigh, self.matching.similarity)

    def _best_stretches(
        self, texts: pa.Array
    ) -> dict[tuple[int, int], tuple[int, float]]:
        """Map each matching (text index, item index) pair to the word offset and similarity of its best window."""
        text_shingles = self.matching.shingles(texts)
        items = self._probes.items
        best_windows = {}
        for row, item, first_start, last_start in self._probes.search(text_shingles):
            size = len(items[item])
            offset = max(first_start, 0)
            region_similarities = compute_window_similarities(
                items[item], text_shingles[row][offset : last_start + size], self._weigh
            )
            similarities = region_similarities[
                first_start - offset + size - 1 : last_start - offset + size
            ]
            best_start = first_start + int(similarities.argmax())
            similarity = float(similarities.max())
            if (
                similarity >= self.matching.similarity
                and similarity > best_windows.get((row, item), (0, 0))[1]
            ):
                best_windows[row, item] = max(best_start, 0), similarity
        return best_windows

    def _weigh(self, shingles: np.ndarray) -> np.ndarray:
        indices, is_shared = find(self.holders["shingle"].to_numpy(), shingles)
        frequencies = np.ones(len(shingles))
        frequencies[is_shared] = self.holders["count"].to_numpy()[indices[is_shared]]
        return np.rint(np.log1p(self.item_count / frequencies) / _WEIGHT_UNIT).astype(
            np.int64
        )
