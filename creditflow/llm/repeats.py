"""Deduplicate long substrings across documents by merging Burrows-Wheeler transforms (BWTs).

A single merge over the whole corpus would shuffle every byte once per refinement pass. Instead, potentially
duplicated text is first partitioned into small groups, and each group is merged within a task:

1. Every window (a substring of the requested length) has an *anchor*: its minimizer, the smallest hash of its
   n-grams. Equal windows have equal anchors, so a window whose anchor occurs once in the corpus is unique.
2. Every other anchor is assigned a group key (``home``): the smallest id of any 1 KB text chunk that contains it.
   Adjacent anchors in duplicated text get the same key, so their windows are shuffled as one *passage*. To bound
   group size, a frequent anchor gets its own key, and the windows of a hot anchor are keyed by their content hash.
3. Each group's passages are distributed round-robin into shards, whose BWTs are merged. An interval of merged rows
   with a long enough common prefix contains all occurrences of one window; the smallest document id keeps it.

Hashes only determine partitioning. Duplicates are identified by comparing the actual bytes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, when, xxhash64

from creditflow.llm import bwt
from creditflow.llm.arrays import (
    RaggedArray,
    build_span_mask,
    cut,
    find,
    merge_spans,
    batch_by_weight,
    concat_ranges,
    find_runs,
)
from creditflow.llm.hashing import GOLDEN_RATIO, read_uint64_windows, mix
from creditflow.llm.tasks import (
    ROW_OVERHEAD_BYTES,
    select_id_and_text,
    map_groups,
    estimate_row_bytes,
)

_HOT_ANCHOR = 0
_HOME_BYTES = 1024
_HOT_TO_FREQUENT_RATIO = 32
_SLICES_PER_BUCKET = 3
_SHARDS_PER_MERGE = 4
_WINDOWS_PER_BATCH = 2**15
_MERGE_BYTES = 2**16
_CUT_BYTES = 2**21

_ANCHORS_SCHEMA = (
    "bucket long, slice long, anchors binary, places binary, counts binary"
)
_HOMES_SCHEMA = "slice long, bucket long, anchors binary, homes binary"
_PASSAGES_SCHEMA = (
    "slice long, start long, end long, doc_id long, home long, passage binary"
)
_SPANS_SCHEMA = "slice long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(
    docs: DataFrame, length: int = 50, slice_bytes: int = 2**22, frequent: int = 1000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal half-open byte spans) and
    ``kept`` (the remaining bytes; binary, since a span may end inside a character). Substrings are matched against
    the original input and never cross document boundaries.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id, are preserved.
    Null ids sort last. Other columns are ignored, and empty input returns no rows.

    ``slice_bytes`` is the amount of text a task holds in memory at once, and ``frequent`` is the occurrence count
    above which an anchor is considered frequent. Neither affects the result.
    """
    if length < 8 or not 1 <= frequent <= 2000:
        raise ValueError("length must be at least 8, and frequent between 1 and 2000")
    texts = select_id_and_text(docs)
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    n_slices = math.ceil(total_bytes / slice_bytes)
    tasks = _DedupTasks(length, math.ceil(n_slices / _SLICES_PER_BUCKET), frequent)

    # All three passes over the texts reuse the output of this shuffle.
    partitioned = texts.withColumn(
        "slice", pmod(xxhash64("doc_id"), lit(n_slices))
    ).repartition("slice")

    def cogroup_with_texts(rows: DataFrame):
        return partitioned.groupBy("slice").cogroup(rows.groupBy("slice"))

    anchors = partitioned.groupBy("slice").applyInArrow(
        lambda rows: tasks.count_anchors(rows), _ANCHORS_SCHEMA
    )
    anchor_groups = anchors.groupBy("bucket").applyInArrow(
        lambda rows: tasks.choose_homes(rows), _HOMES_SCHEMA
    )
    passages = cogroup_with_texts(anchor_groups).applyInArrow(
        lambda rows, groups: tasks.cut_passages(rows, groups), _PASSAGES_SCHEMA
    )
    fallback_key = when(col("passage").isNull(), xxhash64("slice", "start")).otherwise(
        xxhash64("passage")
    )
    keyed_passages = passages.withColumn("home", coalesce("home", fallback_key))
    spans = map_groups(
        keyed_passages,
        ["home"],
        tasks.repeated_spans,
        _SPANS_SCHEMA,
        lambda rows: estimate_row_bytes(rows["passage"]),
        _MERGE_BYTES,
    )
    return cogroup_with_texts(spans).applyInArrow(_remove_spans, _RESULT_SCHEMA)


class _Slice:
    """The concatenated documents of one slice, in an order that is deterministic across passes and task retries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["slice"][0].as_py()
        self.ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.texts = RaggedArray.from_texts(self.rows["text"])


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side steps of the job. An anchor has a bucket id in its high 32 bits and a hash in its low 32 bits."""

    length: int
    buckets: int
    frequent: int

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a slice's distinct anchors with their counts and minimum chunk ids, packed into one row per bucket.

        In periodic text one anchor can remain the minimum for many windows, so runs are weighted by their length.
        """
        doc_slice = _Slice(rows)
        starts, ends, anchors = self._anchor_runs(doc_slice.texts)
        row_idx = doc_slice.texts.rows_at(starts)
        chunk_ids = (
            (mix(doc_slice.ids) >> 33).view(np.int64)[row_idx]
            + (starts - doc_slice.texts.starts[row_idx]) // _HOME_BYTES
            + 1
        )
        order = np.argsort(anchors)
        run_starts, run_ends = find_runs(anchors[order])
        anchors = anchors[order[run_starts]]
        counts = np.add.reduceat((ends - starts)[order] // self.length + 1, run_starts)
        packed = _pack_runs(
            "bucket",
            anchors >> 32,
            anchors=anchors.astype(np.uint32),
            places=np.minimum.reduceat(chunk_ids[order], run_starts).astype(np.uint32),
            counts=np.minimum(counts, 2**16 - 1).astype(np.uint16),
        )
        return packed.add_column(1, "slice", pa.repeat(doc_slice.number, len(packed)))

    def choose_homes(self, rows: pa.Table) -> pa.Table:
        """Assign group keys to a bucket's anchors that occur more than once, and pack the results by slice."""
        anchors = _unpack_column(rows, "anchors", np.uint32)
        slice_ids = _repeat_per_anchor(rows, "slice")
        order = np.argsort(anchors)
        run_starts, run_ends = find_runs(anchors[order])
        counts = np.add.reduceat(
            _unpack_column(rows, "counts", np.uint16)[order], run_starts, dtype=np.int64
        )
        group_keys = np.minimum.reduceat(
            _unpack_column(rows, "places", np.uint32)[order], run_starts
        )
        group_keys = np.where(
            counts > self.frequent, anchors[order[run_starts]] | 1, group_keys
        )
        group_keys[counts > self.frequent * _HOT_TO_FREQUENT_RATIO] = _HOT_ANCHOR
        run_ids = np.empty_like(order)
        run_ids[order] = np.repeat(np.arange(len(run_starts)), run_ends - run_starts)
        repeated_idx = np.flatnonzero((counts > 1)[run_ids])
        packed = _pack_runs(
            "slice",
            slice_ids[repeated_idx],
            anchors=anchors[repeated_idx],
            homes=group_keys[run_ids[repeated_idx]],
        )
        return packed.add_column(1, "bucket", pa.repeat(rows["bucket"][0], len(packed)))

    def cut_passages(self, rows: pa.Table, anchor_groups: pa.Table) -> pa.Table:
        """Extract a slice's passages. Duplicates within the slice are resolved here and emitted as spans without text."""
        doc_slice = _Slice(rows)
        starts, ends, anchors = self._anchor_runs(doc_slice.texts)
        repeated_anchors = _repeat_per_anchor(
            anchor_groups, "bucket"
        ) << 32 | _unpack_column(anchor_groups, "anchors", np.uint32)
        order = np.argsort(repeated_anchors)
        match_idx, is_repeated = find(repeated_anchors[order], anchors)
        starts, ends, group_keys = (
            starts[is_repeated],
            ends[is_repeated],
            _unpack_column(anchor_groups, "homes", np.uint32)[
                order[match_idx[is_repeated]]
            ],
        )
        windows_skipped = ends - np.cumsum(ends - starts)
        run_starts, run_ends = find_runs(
            group_keys, windows_skipped, np.where(group_keys == _HOT_ANCHOR, starts, -1)
        )
        starts, ends, group_keys = (
            starts[run_starts],
            ends[run_ends - 1],
            group_keys[run_starts],
        )

        sizes = np.where(
            group_keys == _HOT_ANCHOR,
            (ends - starts) * self.length,
            ends - starts + self.length,
        )
        batch_results = [
            _collapse_duplicates(
                self._passages(doc_slice, starts[batch], ends[batch], group_keys[batch])
            )
            for batch in list(batch_by_weight(sizes, _CUT_BYTES)) or [slice(0)]
        ]
        return _collapse_duplicates(pa.concat_tables(batch_results))

    def repeated_spans(self, rows: pa.Table) -> pa.Table:
        """Return the spans to remove for a batch of passage groups."""
        is_duplicate = _is_duplicate(rows)
        resolved_spans = rows.filter(is_duplicate).select(["slice", "start", "end"])
        rows = rows.filter(~is_duplicate)
        doc_ids, (run_starts, run_ends) = rows["doc_id"].to_numpy(), find_runs(
            rows["home"].to_numpy()
        )
        has_multiple_docs = np.minimum.reduceat(
            doc_ids, run_starts
        ) < np.maximum.reduceat(doc_ids, run_starts)
        if not has_multiple_docs.any():
            return resolved_spans
        rows = rows.filter(np.repeat(has_multiple_docs, run_ends - run_starts))
        passages = RaggedArray.from_texts(rows["passage"])
        duplicate_starts = self._repeated_windows(passages, rows["doc_id"].to_numpy())
        starts, ends = merge_spans(duplicate_starts, duplicate_starts + 1)
        row_idx = passages.rows_at(starts)
        offsets = (rows["start"].to_numpy() - passages.starts)[row_idx]
        spans = {
            "slice": rows["slice"].take(row_idx),
            "start": starts + offsets,
            "end": ends + offsets + self.length - 1,
        }
        return pa.concat_tables(
            [resolved_spans, pa.table(spans, schema=resolved_spans.schema)]
        )

    def _repeated_windows(
        self, passages: RaggedArray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the start offsets of windows that also occur in a passage with a smaller document id."""
        n_shards = min(_SHARDS_PER_MERGE, len(passages))
        shards = [
            bwt.transform(passages, np.arange(shard, len(passages), n_shards))
            for shard in range(n_shards)
        ]
        merged, common_prefix_lengths = bwt.merge(shards, self.length)
        suffix_doc_ids = np.repeat(doc_ids, passages.lengths)[merged.positions]
        interval_starts = np.flatnonzero(common_prefix_lengths < self.length)
        min_doc_ids = np.repeat(
            np.minimum.reduceat(suffix_doc_ids, interval_starts),
            np.diff(interval_starts, append=len(suffix_doc_ids)),
        )
        return merged.positions[suffix_doc_ids > min_doc_ids]

    def _anchor_runs(
        self, texts: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return runs of windows sharing an anchor as (first window offset, last window offset + 1, anchor) arrays."""
        n_bytes = len(texts.values)
        ngram_size = max(8, self.length * 4 // 7)
        is_long_enough = texts.lengths >= self.length
        is_window_start = build_span_mask(
            n_bytes,
            texts.starts[is_long_enough],
            texts.offsets[1:][is_long_enough] - self.length + 1,
        )
        runs = [np.empty((3, 0), np.int64)]
        for offset in range(0, n_bytes - self.length + 1, _WINDOWS_PER_BATCH):
            data = texts.values[offset : offset + _WINDOWS_PER_BATCH + self.length - 1]
            minimizers = _sliding_minimum(
                _hash_ngrams(data, ngram_size), self.length - ngram_size + 1
            )
            is_valid = is_window_start[offset : offset + len(minimizers)]
            starts, ends = find_runs(minimizers, is_valid)
            runs.append(
                np.stack((starts + offset, ends + offset, minimizers[starts])).compress(
                    is_valid[starts], axis=1
                )
            )
        starts, ends, minimizers = np.concatenate(runs, axis=1)
        return starts, ends, (mix(minimizers) % (self.buckets << 32)).view(np.int64)

    def _passages(
        self,
        doc_slice: _Slice,
        starts: np.ndarray,
        ends: np.ndarray,
        group_keys: np.ndarray,
    ) -> pa.Table:
        """Build one passage per run of windows, or one per window if the run's anchor is hot."""
        is_hot = group_keys == _HOT_ANCHOR
        passages_per_run = np.where(is_hot, ends - starts, 1)
        sizes = (
            np.repeat(np.where(is_hot, 1, ends - starts), passages_per_run)
            + self.length
            - 1
        )
        starts = concat_ranges(starts, passages_per_run)
        group_keys = np.repeat(group_keys, passages_per_run).astype(np.int64)
        return pa.table(
            {
                "slice": pa.repeat(doc_slice.number, len(starts)),
                "start": starts,
                "end": starts + sizes,
                "doc_id": doc_slice.ids[doc_slice.texts.rows_at(starts)],
                "home": pa.array(group_keys, mask=group_keys == _HOT_ANCHOR),
                "passage": cut(doc_slice.texts.values, starts, sizes).to_binary(),
            }
        )


def _hash_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive bytes."""
    chunks = read_uint64_windows(data) * GOLDEN_RATIO
    chunks ^= chunks >> 29
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes += chunks[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _is_duplicate(passages: pa.Table) -> np.ndarray:
    """Flag rows that are already resolved (null passage) or exactly match a passage with a smaller document id."""
    if not len(passages):
        return np.empty(0, bool)
    passage_codes = pc.dictionary_encode(
        passages["passage"].combine_chunks(), null_encoding="encode"
    ).indices.to_numpy()
    doc_ids = passages["doc_id"].fill_null(0).to_numpy()
    min_doc_ids = np.full(len(doc_ids), doc_ids.max())
    np.minimum.at(min_doc_ids, passage_codes, doc_ids)
    return (doc_ids > min_doc_ids[passage_codes]) | passages[
        "passage"
    ].is_null().to_numpy()


def _collapse_duplicates(passages: pa.Table) -> pa.Table:
    """Replace a slice's duplicate passages with the merged spans that cover them."""
    is_duplicate = _is_duplicate(passages)
    starts, ends = merge_spans(
        passages["start"].to_numpy()[is_duplicate],
        passages["end"].to_numpy()[is_duplicate],
    )
    spans = pa.table(
        {"slice": passages["slice"][: len(starts)], "start": starts, "end": ends}
    )
    return pa.concat_tables(
        [passages.filter(~is_duplicate), spans], promote_options="default"
    )


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    doc_slice = _Slice(rows)
    texts = doc_slice.texts
    is_removed = build_span_mask(
        len(texts.values), spans["start"].to_numpy(), spans["end"].to_numpy()
    )
    bounds = np.union1d(find_runs(is_removed)[0], texts.offsets)
    starts = bounds[:-1][is_removed[bounds[:-1]]]
    ends = bounds[1:][is_removed[bounds[:-1]]]
    doc_starts = texts.starts[texts.rows_at(starts)]
    span_offsets = np.searchsorted(starts, texts.offsets)
    relative_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    bytes_removed = np.append(0, np.cumsum(ends - starts))[span_offsets]
    return pa.table(
        {
            "doc_id": doc_slice.rows["doc_id"],
            "n_bytes": texts.lengths,
            "removed": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), relative_spans
            ),
            "kept": RaggedArray(
                texts.values[~is_removed], texts.offsets - bytes_removed
            ).to_binary(),
        }
    )


def _pack_runs(key_name: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per run of equal ``keys``, with each column's values for that run packed as binary."""
    run_starts, run_ends = find_runs(keys)
    packed = {
        name: RaggedArray.from_lengths(
            values.view(np.uint8), (run_ends - run_starts) * values.itemsize
        ).to_binary()
        for name, values in columns.items()
    }
    return pa.table({key_name: keys[run_starts], **packed})


def _unpack_column(rows: pa.Table, name: str, dtype: type) -> np.ndarray:
    return RaggedArray.from_texts(rows[name]).values.view(dtype)


def _repeat_per_anchor(rows: pa.Table, name: str) -> np.ndarray:
    """Repeat each value of a scalar column once per anchor packed in its row."""
    return np.repeat(
        rows[name].to_numpy(), pc.binary_length(rows["anchors"]).to_numpy() // 4
    )
