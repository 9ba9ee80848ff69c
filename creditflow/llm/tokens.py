"""Exact token counts for every prefix of a text, using dynamic programming over a BPE vocabulary.

A token sequence is the byte-pair encoding (BPE) of its text if and only if each adjacent pair, encoded on its own,
yields that same pair. So of the tokens ending at a given character, exactly one is compatible with the last token
of the preceding prefix, and

    count[end] = count[end - length of that token] + 1.

No token can span a byte pair that never occurs in the vocabulary. Texts are split at those boundaries, and each
distinct segment is solved once. The stored counts give the token count of any truncation, and the truncation point
for any token budget, without re-encoding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, get, least, lit, transform, when
from sentencepiece import SentencePieceProcessor

from creditflow.llm.arrays import RaggedArray, batch_by_weight
from creditflow.llm.tasks import BATCH_BYTES, select_id_and_text, estimate_row_bytes

_SPACE_MARK = "▁"
# A Unicode noncharacter that appears in no token, so the model's dummy prefix space cannot merge with the text.
_BARRIER = "\U0010ffff"
_SOLVE_BATCH_BYTES = 2**25
_MAX_CACHED_PAIRS = 500_000
_PROBE_TEXT = " Tokenizers  differ:\tﬁne Ångström,\nunbelievably 12345 ☃\U0001f9ea  "


def count_prefix_tokens(
    docs: DataFrame, model_file: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` for each input row.

    ``prefix_tokens[i]`` (zero-based) is the token count of the first i + 1 characters encoded on their own, without
    BOS or EOS tokens. The counts are not monotonic, since an extra character may complete a longer token.

    ``model_file`` must be a SentencePiece BPE model with byte fallback and no normalization; others are rejected.
    It is read from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``) on the driver and shipped to the executors.

    Null or empty text has no prefixes. Rows are processed independently, so null and duplicate ids pass through;
    other columns are ignored, and empty input returns no rows.
    """
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], model_file).read_bytes()
    _require_plain_bpe(model)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = PrefixTokenCounter(model)
        for batch in batches:
            for batch_slice in batch_by_weight(
                estimate_row_bytes(batch["text"]), _SOLVE_BATCH_BYTES
            ):
                rows = batch[batch_slice]
                for row_slice, counts in counter.count(rows["text"]):
                    n_bytes = pc.binary_length(rows["text"][row_slice]).cast(pa.int64())
                    columns = {
                        "doc_id": rows["doc_id"][row_slice],
                        "n_bytes": n_bytes,
                        "prefix_tokens": counts.to_lists(),
                    }
                    yield pa.record_batch(columns)

    return select_id_and_text(docs).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, prefix_tokens array<int>"
    )


def get_token_count(
    prefix_tokens: Column, max_chars: Column | int | None = None
) -> Column:
    """Return the token count of the text, optionally truncated to ``max_chars`` characters."""
    length = (
        F.size(prefix_tokens)
        if max_chars is None
        else least(F.size(prefix_tokens), lit(max_chars))
    )
    return coalesce(get(prefix_tokens, (length - 1).cast("int")), lit(0)).cast("long")


def get_max_prefix_length(prefix_tokens: Column, max_tokens: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``max_tokens`` tokens."""
    valid_lengths = transform(
        prefix_tokens, lambda count, i: when(count <= max_tokens, i + 1).otherwise(0)
    )
    return when(
        get_token_count(prefix_tokens) <= max_tokens, F.size(prefix_tokens)
    ).otherwise(array_max(valid_lengths))


class PrefixTokenCounter:
    """Prefix token counter for one SentencePiece model. Its whitespace marker is represented as a plain space."""

    def __init__(self, model: bytes):
        self._encoder = encoder = SentencePieceProcessor(model_proto=model)
        self._lead = encoder.normalize("a")[:-1].replace(_SPACE_MARK, " ")
        ids = list(range(len(encoder)))
        is_reserved = map(
            any,
            zip(encoder.is_byte(ids), encoder.is_control(ids), encoder.is_unknown(ids)),
        )
        vocab = zip(ids, encoder.id_to_piece(ids), is_reserved)
        self._ids = {
            piece.replace(_SPACE_MARK, " "): token_id
            for token_id, piece, skip in vocab
            if not skip
        }
        self._pairs: dict[tuple[str, str], bool] = {}

        # Maps each token prefix to its suffixes that are tokens, longest first; values are computed lazily.
        self._endings: dict[str, list[str] | None] = {
            token[:size]: None
            for token in self._ids
            for size in range(1, len(token) + 1)
        }
        token_bytes = RaggedArray.from_texts(pa.array(list(self._ids)))
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        self._can_cut.put(
            np.delete(_pack_byte_pairs(token_bytes.values), token_bytes.starts), False
        )

    def count(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield each batch's slice of ``texts`` with the prefix token counts of its texts."""
        batch_slices = list(batch_by_weight(estimate_row_bytes(texts), BATCH_BYTES))
        segments = pc.dictionary_encode(
            pa.chunked_array(
                [self._segments(texts[batch_slice]) for batch_slice in batch_slices]
            )
        )
        segment_deltas = self._solve(segments.chunk(0).dictionary.cast(pa.string()))
        for batch_slice, chunk in zip(batch_slices, segments.chunks, strict=True):
            deltas = RaggedArray.from_texts(
                segment_deltas.take(chunk.indices)
            ).values.view(np.int8)
            totals = np.cumsum(np.append(np.int8(0), deltas), dtype=np.int32)
            lengths = pc.utf8_length(texts[batch_slice]).to_numpy()
            padded = RaggedArray.from_lengths(totals[1:], lengths + len(self._lead))
            counts = padded.values - np.repeat(totals[padded.starts], padded.lengths)
            yield batch_slice, RaggedArray.from_lengths(
                np.delete(counts, padded.starts) if self._lead else counts, lengths
            )

    def _segments(self, texts: pa.Array) -> pa.Array:
        """Preprocess texts as the model does and split at boundaries no token can span. The last segment is empty."""
        normalized = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        data = RaggedArray.from_texts(
            pc.binary_join_element_wise(self._lead, normalized, "")
        )
        is_boundary = np.append(self._can_cut.take(_pack_byte_pairs(data.values)), True)
        is_boundary[data.offsets] = True
        return RaggedArray(
            data.values, np.append(np.flatnonzero(is_boundary), len(data.values))
        ).to_binary()

    def _solve(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token count deltas, as one signed byte per character.

        Segments are processed in sorted order, so each reuses the DP table for its common prefix with the previous one.
        """
        order = pc.sort_indices(segments)
        segments = segments.take(order)
        deltas, all_deltas = bytearray(), bytearray()
        last_tokens, counts, states = [""], [0], [""]
        for segment, prefix_len in zip(
            segments.to_pylist(), _common_prefix_lengths(segments).tolist()
        ):
            del (
                deltas[prefix_len:],
                last_tokens[prefix_len + 1 :],
                counts[prefix_len + 1 :],
                states[prefix_len + 1 :],
            )
            for char in segment[prefix_len:]:
                state, candidates = self._advance(states[-1], char)
                token = char
                cost = 1 if char in self._ids else len(char.encode())
                for candidate in candidates:
                    if self._stays_apart(last_tokens[-len(candidate)], candidate):
                        token, cost = candidate, 1
                        break
                total = counts[-len(token)] + cost
                deltas.append((total - counts[-1]) % 256)
                last_tokens.append(token)
                counts.append(total)
                states.append(state)
            all_deltas += deltas
        table = RaggedArray.from_lengths(
            np.frombuffer(all_deltas, np.uint8), pc.utf8_length(segments).to_numpy()
        )
        return table.to_binary().take(pc.sort_indices(order))

    def _advance(self, state: str, char: str) -> tuple[str, list[str]]:
        """Return the next state and the candidates for the last token.

        The next state is the longest suffix of ``state + char`` that is a token prefix. The candidates are its
        suffixes that are multi-character tokens. If none is valid as the last token, the character itself is used.
        """
        state += char
        while state and state not in self._endings:
            state = state[1:]
        if (candidates := self._endings.get(state)) is None:
            suffixes = (state[start:] for start in range(len(state) - 1))
            candidates = self._endings[state] = [
                suffix for suffix in suffixes if suffix in self._ids
            ]
        return state, candidates

    def _stays_apart(self, left: str, right: str) -> bool:
        """Return whether the encoding of ``left + right`` has ``right`` as its last token."""
        if (is_valid := self._pairs.get((left, right))) is None:
            if len(self._pairs) >= _MAX_CACHED_PAIRS:
                self._pairs.clear()
            is_valid = self._pairs[left, right] = (
                self._encoder.encode(_BARRIER + left + right)[-1] == self._ids[right]
            )
        return is_valid


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each byte and its predecessor into a 16-bit integer."""
    return np.roll(data, 1).astype(np.uint16) << 8 | data


def _common_prefix_lengths(texts: pa.Array) -> np.ndarray:
    """Return the character length of each text's longest common prefix (LCP) with the previous text."""
    code_points = np.frombuffer(
        RaggedArray.from_texts(texts).values.tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    characters = RaggedArray.from_lengths(code_points, pc.utf8_length(texts).to_numpy())
    starts = characters.starts
    lengths = characters.lengths
    lcp = np.zeros(len(texts), np.int64)
    rows = np.arange(1, len(texts))
    while len(rows):
        rows = rows[lcp[rows] < np.minimum(lengths[rows], lengths[rows - 1])]
        rows = rows[
            code_points[starts[rows] + lcp[rows]]
            == code_points[starts[rows - 1] + lcp[rows]]
        ]
        lcp[rows] += 1
    return lcp


def _require_plain_bpe(model: bytes) -> None:
    encoder = SentencePieceProcessor(model_proto=model)
    ((_, counts),) = PrefixTokenCounter(model).count(pa.array([_PROBE_TEXT]))
    if counts[0].tolist() != [
        len(encoder.encode(_PROBE_TEXT[: i + 1])) for i in range(len(_PROBE_TEXT))
    ]:
        raise ValueError(
            "only BPE models with byte fallback and without normalization are supported"
        )
