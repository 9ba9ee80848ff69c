"""Test fragment-level schema validation against whole-document validation. The XML is synthetic."""

from __future__ import annotations

from importlib.resources import files
from random import Random

import pytest
from pyspark.sql.functions import from_xml

from creditflow.plans.validation import validate_documents
from creditflow.quality.schema_validation import (
    SchemaValidationError,
    XmlSchema,
    load_bundled_xsd,
    require_valid,
    schema_breaches,
    build_schema_results,
)
from creditflow.queries.inputs import QueryInputs
from creditflow.queries.validation import (
    check_child_order,
    check_document_structure,
    output_schema_validation,
    schema_breach_summary,
)
from tests.support import (
    assert_same_rows,
    make_archive_df,
    collect_tuples,
    write_archive,
)

VALID_XML = """<?xml version="1.0" encoding="UTF-8"?>
<Doc3040 DtBase="2026-05" CNPJ="99100273" Remessa="1" Parte="1" TotalCli="1" NomeResp="A &amp; B" \
EmailResp="a@bank.example" TelResp="0000001234">
<Cli Cd="00000000001" Tp="1" Autorzc='S'>
 <Op IPOC="99100273020410001" Contrt="1" Mod="0204" DtContr="2024-02-29">
  <Venc v110="250.00"/>
  <Gar Tp="0901"/>
  <Inf Tp="0101"/>
  <ContInstFinRes4966 EstInstFin="1">
   <Estagio Motivo="101" DtAlocacao="2026-05"/>
  </ContInstFinRes4966>
 </Op>

 <Op IPOC="99100273020410002" Contrt="2" Mod="0204"></Op>
</Cli>
</Doc3040>"""

INVALID_CASES = [
    ('v110="250.00"', 'v110="250,00"', 4, "invalid_content", "Op"),
    ("2024-02-29", "2025-02-29", 4, "invalid_attributes", "Op"),
    ("'S'", "'s'", 3, "invalid_attributes", "Cli"),
    ('Contrt="1"', f'Contrt="{"1" * 41}"', 4, "invalid_attributes", "Op"),
    ('Contrt="2"', 'Contrt="&#0;"', 13, "malformed", "Op"),
    ('Remessa="1"', 'Remessa="x"', 1, "invalid_attributes", "Doc3040"),
    ("?>", "?><!DOCTYPE Doc3040>", 1, "malformed", "Doc3040"),
    ('<Gar Tp="0901"', "<Gar", 4, "invalid_content", "Op"),
    ('<Gar Tp="0901"', '<Gar Tp="0901" New=""', 4, "invalid_content", "Op"),
    ('<Gar Tp="0901"', '<Gar Tp="0901" Tp="0901"', 4, "malformed", "Op"),
    ('<Gar Tp="0901"', "<Sicor", 4, "invalid_content", "Op"),
    ('<Gar Tp="0901"', '<Gar Tp="&"', 4, "malformed", "Op"),
    ('<Inf Tp="0101"', "<Venc", 4, "invalid_content", "Op"),
    ("</Cli>", "</Cli>text", 14, "malformed", "/Cli"),
    ("</Cli>", "</Cli>\n</Cli>", 14, "misplaced_tag", "/Cli after /Cli"),
    ("\n</Doc3040>", "", 14, "unfinished_document", "the end after /Cli"),
]
XML_VARIANTS = [
    VALID_XML.replace("'S'", '"&#83;"'),
    VALID_XML.replace(" Tp=", "\n Tp=").replace("<Op ", "<Op\n"),
    VALID_XML.replace("<Gar", "<!-- <Op> was here --><!-- two\nlines --><Gar").replace(
        "</Cli>", "</Cli><!-- end -->"
    ),
    VALID_XML.replace("\n", ""),
    VALID_XML.replace("</Cli>", '</Cli><Cli Cd="2" Tp="1"/>'),
]


def make_document_lines(spark, documents):
    rows = [
        {
            "doc_name": str(doc_id),
            "route": "RUNON",
            "line_id": line_id,
            "line_text": line,
        }
        for doc_id, text in enumerate(documents)
        for line_id, line in enumerate(text.split("\n"), start=1)
    ]
    return make_archive_df(spark, "delivered_lines", rows)


def test_reports_each_violation_once_with_line_number(spark):
    lines_df = make_document_lines(
        spark,
        [
            *(VALID_XML.replace(old, new) for old, new, *_ in INVALID_CASES),
            VALID_XML,
            *XML_VARIANTS,
        ],
    )
    violations_df = schema_breaches(lines_df, XmlSchema(spark, load_bundled_xsd()))
    assert_same_rows(
        violations_df,
        [(str(doc_id), *case[2:]) for doc_id, case in enumerate(INVALID_CASES)],
    )


def test_results_for_mutated_documents_match_validating_parser(spark):
    rng, documents = Random(5), []
    for _ in range(200):
        declaration, *lines = VALID_XML.split("\n")
        index = rng.randrange(len(lines))
        selected_line = lines.pop(index) if rng.random() < 0.6 else lines[index]
        if rng.random() < 0.8:
            lines.insert(max(index + rng.randint(-2, 2), 0), selected_line)
        documents.append("\n".join([declaration, *lines]))
    options = {
        "rowValidationXSDPath": str(files("creditflow.quality") / "register.xsd")
    }
    docs_df = spark.createDataFrame(
        [(str(doc_id), text) for doc_id, text in enumerate(documents)], ["name", "text"]
    )
    expected = collect_tuples(
        docs_df.select(
            "name", from_xml("text", "_CNPJ string", options)["_CNPJ"].isNotNull()
        )
    )
    assert 20 < sum(is_valid for _, is_valid in expected) < 180

    lines = make_document_lines(spark, documents)
    result_df = build_schema_results(
        lines, schema_breaches(lines, XmlSchema(spark, load_bundled_xsd()))
    )
    assert_same_rows(result_df.select("doc_name", "valid"), expected)


def test_known_invalid_documents_fail_delivery(spark, sample_dir):
    result_df = output_schema_validation(spark, sample_dir)
    truncated = collect_tuples(
        check_document_structure(spark, sample_dir).filter("NOT closed"), "doc_name"
    )
    out_of_order = collect_tuples(check_child_order(spark, sample_dir), "doc_name")
    assert truncated and {*truncated, *out_of_order} <= set(
        collect_tuples(result_df.filter("NOT valid"), "doc_name")
    )
    with pytest.raises(SchemaValidationError):
        require_valid(result_df)


def test_summary_counts_violations_by_cause(spark, tmp_path):
    xml_lines = VALID_XML.replace('Mod="0204"', 'Mod="x"').split("\n")
    rows = [
        {"doc_name": "a", "line_id": line_id, "line_text": line}
        for line_id, line in enumerate(xml_lines, start=1)
    ]
    summary_df = schema_breach_summary(
        spark, write_archive(tmp_path, {"delivered_lines": rows})
    )
    assert collect_tuples(summary_df) == [("a", "invalid_attributes", "Op", 2, 4)]


def test_enforces_numeric_facets_of_archived_schema(spark, sample_dir):
    lines_df = make_document_lines(
        spark,
        [
            VALID_XML.replace("250.00", amount)
            for amount in ("0", "-1", "0.001", "1" * 19)
        ],
    )
    violations_df = schema_breaches(
        lines_df, XmlSchema(spark, QueryInputs(spark, sample_dir).xsd())
    )
    assert_same_rows(
        violations_df.select("doc_name", "rule"),
        [(name, "invalid_content") for name in "123"],
    )


def test_valid_document_passes_without_account_extract(spark, tmp_path, caplog):
    result_df = validate_documents(
        make_document_lines(spark, [VALID_XML]), None, str(tmp_path)
    )
    assert collect_tuples(result_df, "clients", "operations", "passed") == [
        (1, 2, True)
    ]
    assert "no account extract" in caplog.text
