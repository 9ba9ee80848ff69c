"""Boolean trigram queries derived from regular expressions, and an inverted index to evaluate them.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three UTF-8 bytes with A-Z
lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

from creditflow.llm.arrays import RaggedArray, distinct
from creditflow.llm.hashing import normalize_texts, make_translation_table

_MAX_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8
_LOWERCASE_TABLE = make_translation_table("")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR query whose terms are trigrams or nested queries."""

    needs_all: bool
    terms: frozenset[TrigramQuery | bytes]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def derive_query(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every text that matches ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    return _build_required_query(*_analyze_sequence(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """An inverted index from each trigram in ``wanted`` to the sorted indices of the texts that contain it."""

    def __init__(self, texts: RaggedArray, wanted: Iterable[bytes]):
        data = normalize_texts(texts, _LOWERCASE_TABLE).values.astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        is_indexed = np.zeros(2**24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in wanted]] = True
        positions = np.flatnonzero(is_indexed.take(codes))
        rows = texts.rows_at(positions)
        entries = codes[positions].astype(np.int64) << 32 | rows
        self._entries = distinct(entries[positions + 3 <= texts.offsets[rows + 1]])
        self._size = len(texts)

    def search(self, term: TrigramQuery | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy ``term``."""
        if isinstance(term, bytes):
            code = int.from_bytes(term)
            start, end = np.searchsorted(self._entries, [code << 32, (code + 1) << 32])
            return self._entries[start:end] - (code << 32)
        if not term.terms:
            return np.arange(self._size)
        postings = sorted(map(self.search, term.terms), key=len)
        if term.needs_all:
            return reduce(
                lambda left, right: (
                    np.intersect1d(left, right, True) if len(left) else left
                ),
                postings,
            )
        return distinct(np.concatenate(postings))


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(queries) - {MATCH_ALL})


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _build_required_query(
    strings: set[bytes] | None, query: TrigramQuery = MATCH_ALL
) -> TrigramQuery:
    """Build the query for a subpattern that matches exactly ``strings``; fall back to ``query`` if they are unknown."""
    if strings is None:
        return query
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in strings
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> tuple[set[bytes] | None, TrigramQuery]:
    """Return a node sequence's exact match set if it is small, otherwise None and a query its matches must satisfy."""
    required, strings = [], {b""}
    for node in nodes:
        node_strings, query = _analyze_node(*node)
        if (
            node_strings is not None
            and len(strings) * len(node_strings) <= _MAX_STRINGS
        ):
            strings = {prefix + suffix for prefix in strings for suffix in node_strings}
        else:
            required += [_build_required_query(strings), query]
            strings = node_strings or {b""}
    return (
        (None, _all_of([*required, _build_required_query(strings)]))
        if required
        else (strings, MATCH_ALL)
    )


def _analyze_node(opcode: int, argument) -> tuple[set[bytes] | None, TrigramQuery]:
    match str(opcode), argument:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}, MATCH_ALL
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}, MATCH_ALL
        case "RANGE", (low, high) if high - low < _MAX_CHAR_CLASS_SIZE:
            return _analyze_alternation(
                [_analyze_node(syntax.LITERAL, code) for code in range(low, high + 1)]
            )
        case "IN", members if len(members) <= _MAX_CHAR_CLASS_SIZE:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case "BRANCH", (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case "SUBPATTERN", (_, flags, _, body) if not flags & re.UNICODE:
            return _analyze_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            body,
        ):
            if min_repeats:
                return None, _build_required_query(
                    *_analyze_sequence(list(body) * min(min_repeats, 3))
                )
            if max_repeats == 1:
                return _analyze_alternation(
                    [_analyze_sequence(body), _analyze_sequence([])]
                )
    return None, MATCH_ALL


def _analyze_alternation(
    branches: list[tuple[set[bytes] | None, TrigramQuery]],
) -> tuple[set[bytes] | None, TrigramQuery]:
    if all(strings is not None for strings, _ in branches):
        return set().union(*(strings for strings, _ in branches)), MATCH_ALL
    return None, _any_of(_build_required_query(*branch) for branch in branches)
