"""NumPy utilities for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_texts(cls, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build an array with one row of bytes per text. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` in the flat array to row indices."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, rows: np.ndarray) -> RaggedArray:
        return cut(
            self.values, self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by the boolean ``mask``, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    positions = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return positions + np.arange(len(positions))


def cut(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Extract possibly overlapping slices of ``values`` as the rows of a ragged array."""
    return RaggedArray.from_lengths(values[concat_ranges(starts, lengths)], lengths)


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the maximal runs of equal keys."""
    bounds = np.append(np.flatnonzero(mark_run_starts(*keys)), len(keys[0]))
    return bounds[:-1], bounds[1:]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's insertion index in the ascending ``sorted_keys`` and whether it was found."""
    indices = np.searchsorted(sorted_keys, values)
    if not len(sorted_keys):
        return indices, np.zeros(indices.shape, bool)
    return indices, sorted_keys.take(indices, mode="clip") == values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def build_span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open spans."""
    bounds = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(bounds) + 1) % 2 == 1, np.diff(bounds, prepend=0, append=size)
    )


def batch_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``. An oversized item gets its own slice."""
    cumulative, start = np.cumsum(weights), 0
    while start < len(cumulative):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative, cumulative[start] - weights[start] + limit, side="right"
                )
            ),
        )
        yield slice(start, end)
        start = end


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Build the suffix array of concatenated strings, each terminated by a unique sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each pass. If ``depth`` is set,
    suffixes with a common prefix of that length are adjacent but in no particular order.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    keys, prefix_length = symbols, 1
    while True:
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied[key_order]]
        is_run_start = mark_run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        if not len(tied) or (depth is not None and prefix_length >= depth):
            return order
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
