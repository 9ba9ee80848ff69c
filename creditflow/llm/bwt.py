"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting suffixes.

Merging uses the interleave refinement of Holt and McMillan, "Merging of multi-string BWTs with applications"
(2014). Longest common prefix (LCP) lengths are computed as a by-product, as in Egidi and Manzini, "Lightweight
BWT and LCP merging via the Gap algorithm" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from creditflow.llm.arrays import (
    RaggedArray,
    mark_run_starts,
    concat_ranges,
    build_suffix_array,
)

# UTF-8 never uses byte 255, so every byte is incremented by one to reserve zero as the string terminator.
_SENTINEL = 0


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each sorted suffix. A string's empty suffix has position -1."""

    symbols: np.ndarray
    positions: np.ndarray


def transform(strings: RaggedArray, rows: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of the shard selected by ``rows``. Positions index into ``strings.values``."""
    lengths = strings.lengths[rows]
    positions = np.insert(
        concat_ranges(strings.starts[rows], lengths), np.cumsum(lengths), -1
    )
    sentinel_indices = np.flatnonzero(positions < 0)
    symbols = np.append(strings.values + np.uint8(1), np.uint8(_SENTINEL))[positions]
    keys = symbols.astype(np.int32)
    keys[sentinel_indices] = np.arange(-len(sentinel_indices), 0)
    suffix_array = build_suffix_array(keys)
    return BurrowsWheelerTransform(symbols[suffix_array - 1], positions[suffix_array])


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Interleave the shards' rows so that their suffixes are ordered by the first ``depth`` bytes.

    Also returns each row's LCP length with the previous row, capped at ``depth``. If the interleave orders
    suffixes by h bytes, a stable sort on the preceding symbol orders them by h + 1. Adjacent rows with an LCP
    length of n are split into separate blocks in pass n + 1.
    """
    symbols = np.concatenate([shard.symbols for shard in shards])
    offsets = np.cumsum([0, *(len(shard.symbols) for shard in shards[:-1])])
    lf_mapping = np.concatenate(
        [
            offset + _compute_lf_mapping(shard.symbols)
            for offset, shard in zip(offsets, shards)
        ]
    )
    empty_suffixes = lf_mapping[symbols == _SENTINEL]

    interleave = np.arange(len(symbols))
    block_ids = np.zeros(len(symbols), np.int32)
    lcp = np.zeros(len(symbols), np.min_scalar_type(depth))
    is_block_start = mark_run_starts(np.sort(symbols, kind="stable"))
    is_block_start[: len(empty_suffixes)] = True
    for _ in range(depth):
        symbol_order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave).take(symbol_order)
        interleave[: len(empty_suffixes)] = empty_suffixes
        is_block_start |= mark_run_starts(block_ids.take(symbol_order))
        if is_block_start.all():
            break
        lcp += ~is_block_start
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
    positions = np.concatenate([shard.positions for shard in shards])
    return BurrowsWheelerTransform(symbols[interleave], positions[interleave]), lcp


def _compute_lf_mapping(symbols: np.ndarray) -> np.ndarray:
    """Compute the last-to-first (LF) mapping from each row to the row of the suffix one symbol longer."""
    lf_mapping = np.empty(len(symbols), np.int64)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    return lf_mapping
