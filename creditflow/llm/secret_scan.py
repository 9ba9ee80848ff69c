"""Credential detection and redaction, using a trigram index to skip most rules for most texts.

The index is partitioned by document: each task indexes the texts it reads, intersects the posting lists for each
rule's query, and runs the rule's regex only on the candidate texts. A rule without required trigrams runs on
every text. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from creditflow.llm.arrays import RaggedArray
from creditflow.llm.tasks import map_text, sanitize_text
from creditflow.llm.trigrams import TrigramIndex, derive_query

Span = tuple[str, int, int]


class Rule(NamedTuple):
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    A match counts only if its capture ``group`` has at least ``min_length`` characters. Character classes and
    case folding use ASCII semantics.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented token and key formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{11,31}-----)?",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"\b[a-z][a-z0-9+]{1,20}://[^\s:/@]{1,128}:[^\s/@]{3,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of the secrets found in each input row.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then by the order of ``rules``.
    Spans of different kinds may overlap. Null or empty text has no spans. Rows are scanned independently, so
    null and duplicate ids pass through; other columns are ignored, and empty input returns no rows.
    """
    scanner = _Scanner(rules)
    result_type = "array<struct<kind: string, start: int, end: int>>"
    spans = map_text(
        sanitize_text(),
        lambda texts: pa.array(scanner.find(texts), _SPANS_TYPE),
        result_type,
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging overlapping spans.

    All rows and columns of ``docs`` are preserved. Null text and text without secrets are left unchanged.
    """
    scanner = _Scanner(rules)

    def redact(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, scanner.find(texts))
        redacted = [
            marker.join(_split_around_spans(text.as_py(), spans)) if spans else None
            for text, spans in text_spans
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", coalesce(map_text(sanitize_text(), redact, "string"), "text")
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self._searches = [
            (rule, re.compile(rule.pattern, re.ASCII), derive_query(rule.pattern))
            for rule in rules
        ]
        self._trigrams = set().union(
            *(query.trigrams() for _, _, query in self._searches)
        )

    def find(self, batch: pa.Array) -> list[list[Span]]:
        index = TrigramIndex(RaggedArray.from_texts(batch), self._trigrams)
        texts = batch.to_pylist()
        spans_by_row: list[list[Span]] = [[] for _ in texts]
        for rule, regex, query in self._searches:
            for row in index.search(query).tolist():
                matches = regex.finditer(texts[row])
                spans_by_row[row] += [
                    (rule.kind, *m.span())
                    for m in matches
                    if len(m[rule.group] or "") >= rule.min_length
                ]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _split_around_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the text before, between and after the spans, merging spans that overlap."""
    offset = 0
    for _, start, end in spans:
        if start >= offset:
            yield text[offset:start]
        offset = max(offset, end)
    yield text[offset:]
