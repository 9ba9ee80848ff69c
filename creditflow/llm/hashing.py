"""Vectorized 64-bit hashing of words and word shingles."""

from __future__ import annotations

import string

import numpy as np

from creditflow.llm.arrays import RaggedArray, concat_ranges

SPACE = ord(" ")
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


def normalize_texts(texts: RaggedArray, table: bytes) -> RaggedArray:
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().translate(table), np.uint8), texts.offsets
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_word_bounds(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-space bytes. Runs never cross text boundaries."""
    in_word = np.concatenate(([False], texts.values != SPACE, [False]))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Hash the space-separated words of each text. Long words are hashed in full, without truncation."""
    starts, ends = find_word_bounds(texts)
    lengths = ends - starts
    chunks = read_uint64_windows(texts.values)
    hashes = mix(
        chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
    tails = chunks[starts[word_idx] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[word_idx] - offsets, mode="clip"
    )
    hashes[long_words] += np.add.reduceat(
        mix(tails + mix(offsets)), np.cumsum(tail_counts) - tail_counts
    )
    return RaggedArray(mix(hashes), np.searchsorted(starts, texts.offsets))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive values."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, width):
        combined = combined * GOLDEN_RATIO + hashes[offset : offset + num_windows]
    return mix(combined)


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's shingles of ``width`` words, in order. Texts with fewer words have no shingles."""
    counts = np.maximum(words.lengths - width + 1, 0)
    return RaggedArray.from_lengths(
        hash_windows(words.values, width)[concat_ranges(words.starts, counts)], counts
    )
