from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditflow.llm.arrays import RaggedArray
from creditflow.llm.queries import secret_report
from creditflow.llm.secret_scan import RULES, redact_secrets, scan_secrets
from creditflow.llm.trigrams import MATCH_ALL, TrigramIndex, derive_query
from tests.llm.corpus import documents, read_parquet_rows

# All credentials in this module are dummy test values.
ACCESS = "AKIA" + "MADEUP0" * 2
HEX = "0123456789abcdef"
TEXTS = [
    None,
    "",
    f"\U0001f511é {ACCESS} {ACCESS[:-1]} {ACCESS.lower()} {HEX} {HEX[:-1]} {HEX.upper()}",
    f'API_Key\' :  "{HEX}{HEX}" token=short password=passwd=12345 ApiKey={ACCESS}',
    "to\u212aen=madeupmadeupmadeup \u017fecret=madeupmadeupmadeup token\t=madeupmadeupmadeup",
    "filler " * 200_000 + "secret: made/up+value_1",
    "ghp_" + "X" * 36 + " postgres://user:madeup@db.example/",
]
PATTERNS = [rule.pattern for rule in RULES] + [
    r"ab(cd|ef)?gh",
    r"(abc)+d|x*yz[12]w",
    r"[^a]bcd[a-c]{2,}é{3}",
    r"\bfoo(?=bar)bar(?:baz){0,2}qux",
    r"(a|bb|ccc)(d|ee)(f|)gh",
]


def reference_report(doc_id, text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(assign_pattern, text or "", re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 12
        ],
        "access": [
            m.span()
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 18
        ],
        "hex": [
            m.span() for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16
        ],
    }
    spans = sorted(
        ((kind, *span) for kind, spans in spans_by_kind.items() for span in spans),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def candidates(pattern, texts):
    query = derive_query(pattern)
    return (
        TrigramIndex(RaggedArray.from_texts(pa.array(texts)), query.trigrams())
        .search(query)
        .tolist()
    )


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(deadline=None, database=None, max_examples=15)
@given(data=st.data())
def test_trigram_index_has_no_false_negatives(pattern, data):
    generator_regex = re.compile(pattern.replace("(?=bar)", ""), re.ASCII)
    text = data.draw(st.from_regex(generator_regex, fullmatch=True))
    assert 1 in candidates(pattern, ["", text, "nothing"])


def test_index_prunes_candidates_unless_rule_has_no_trigrams():
    assert [rule.kind for rule in RULES if derive_query(rule.pattern) == MATCH_ALL] == [
        "hex"
    ]
    assert candidates(
        RULES[0].pattern, ["plain", "a Token", "tok", "en", "api key", "APIKEY"]
    ) == [1, 5]


def test_report_matches_full_scan(spark, sample_dir, tmp_path):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    rows += [(-1 - i, text) for i, text in enumerate(TEXTS)] * 2
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = secret_report(spark, str(tmp_path)).collect()
    assert sorted(tuple(row)[:5] for row in report) == sorted(
        reference_report(*row) for row in rows
    )
    assert {row.spans for row in report if row.doc_id == -7} == {
        "github_token:0:40,url_password:41:64"
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "clean"),
        (3, f"{HEX} é token={HEX}{ACCESS} then {ACCESS}."),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df, marker="#")
    assert redacted_df.columns == docs_df.columns
    assert {row.doc_id: row.text for row in redacted_df.collect()} == {
        1: None,
        2: "",
        None: "clean",
        3: "# é # then #.",
    }


def test_empty_table(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
