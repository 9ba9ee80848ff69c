"""Test source parsing against Python's built-in XML parser. All XML is synthetic; some is intentionally malformed."""

from __future__ import annotations

import gzip
import logging
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from creditflow.layout import CLIENT, OPERATION
from creditflow.operators.fragments import get_output_columns
from creditflow.operators.parsing import mark_well_formed
from creditflow.queries import audits, delivery, source
from creditflow.queries.inputs import QueryInputs
from creditflow.sources.register import (
    parse_files,
    read_blocks,
    scan_clients,
    stage_blocks,
)
from tests import plain_xml
from tests.support import (
    assert_same_rows,
    make_archive_df,
    read_table_rows,
    collect_tuples,
    write_archive,
)


def make_document(*blocks: str, root: str = '<Doc3040 DtBase="2026-05">') -> str:
    return "\n".join(
        ['<?xml version="1.0" encoding="UTF-8"?>', root, *blocks, "</Doc3040>\n"]
    )


def read_parsed_blocks(data_dir):
    blocks = (
        (block, plain_xml.parse(block["block_text"]))
        for block in read_table_rows(data_dir, "register_blocks")
    )
    return [(block, tree) for block, tree in blocks if tree is not None]


def test_parses_file_across_input_splits_without_losing_blocks(
    spark, set_conf, tmp_path
):
    client_ids = [f"çã😀{i}" for i in range(500)]
    blocks = [
        f'<Cli\nCd="{cd}"><Op Mod="1"/><Op><Inf/></Op></Cli>' for cd in client_ids
    ]
    (tmp_path / "a.xml").write_text(
        make_document(*blocks[:250], '<Cli Cd="cut"><Op', *blocks[250:]), "utf-8-sig"
    )
    set_conf(
        {"spark.sql.files.maxPartitionBytes": 997, "spark.sql.files.openCostInBytes": 1}
    )
    assert read_blocks(spark, str(tmp_path)).rdd.getNumPartitions() > 20
    clients_df = scan_clients(spark, str(tmp_path)).select("cd", "operations", "infos")
    assert_same_rows(clients_df, [(cd, 2, 1) for cd in client_ids])


@pytest.mark.parametrize(
    ("path", "expected"),
    [("", "abc"), ("a.xml", "a"), ("d.txt", "d"), ("[b-e]*", "bcde")],
)
def test_source_path_accepts_folder_file_or_glob(
    spark, tmp_path, caplog, path, expected
):
    (tmp_path / "a.xml").write_text(
        make_document('<Cli Cd="a"/>', "<!-- a remark between blocks -->")
    )
    (tmp_path / "c.xml.gz").write_bytes(
        gzip.compress(make_document('<Cli Cd="c"/>').encode())
    )
    for name in ("b [1].Xml", "d.txt", "e"):
        (tmp_path / name).write_text(make_document(f'<Cli Cd="{name[0]}"/>'))
    assert_same_rows(scan_clients(spark, str(tmp_path / path)).select("cd"), expected)
    assert caplog.text.count("is skipped") == (0 if path else 2)


@pytest.mark.parametrize("split_bytes", [97, 2**20])
def test_files_and_tables_yield_same_clients_regardless_of_file_name_or_adjacent_blocks(
    spark, set_conf, tmp_path, split_bytes
):
    block_texts = [
        *(
            "junk",
            '<Cli Cd="a"><Op/></Cli>',
            "<Cl",
            '<Cli Cd="b"/>',
            "junk",
            '<Cli Cd="no"></Cli></Doc3040>junk',
        ),
        *(
            '<Cli Cd="no"/></Doc3040>',
            '<Cli Cd="no"><Op/></Cli>x',
            '<Cli Cd="c"><!-- </Cli>\n</Doc3040> --></Cli>',
        ),
        *(
            "</Doc3040>",
            '<Cli Cd="d"></Cli>',
            "</Cli>",
            '<Cli Cd="no"><!-- open',
            '<Cli Cd="e"/> ',
            "",
        ),
    ]
    file_names = [
        "a.xml",
        "b.Xml",
        "c.txt",
        "none",
        "_hidden",
        "plain.xml.gz",
        "up/../x:[*]",
        "",
    ]
    files = [
        {"file_id": i - 3, "file_name": name, "prolog": "<Doc3040>"}
        for i, name in enumerate(file_names)
    ]
    blocks = [
        {"file_id": file["file_id"], "block_text": text}
        for file in files
        for text in block_texts
    ]
    block_rows = [
        {"block_id": block_id, **block} for block_id, block in enumerate(blocks)
    ]
    archive = write_archive(
        tmp_path, {"register_files": files, "register_blocks": block_rows}
    )
    assert_same_rows(
        source.xml_operation_flatten(spark, archive).select("cd"),
        "abcde" * len(file_names),
    )

    set_conf({"spark.sql.files.maxPartitionBytes": split_bytes})
    clients_df = scan_clients(spark, *QueryInputs(spark, archive).source_files())
    set_conf({"spark.sql.files.maxPartitionBytes": 2**20})
    for result_df in (clients_df, delivery.register_normalize(spark, archive)):
        assert_same_rows(
            result_df.select("file_name", "cd"),
            [(name, cd) for name in file_names for cd in "abcde"],
        )


def test_rejects_text_outside_valid_blocks_and_detects_truncated_files(spark, tmp_path):
    malformed_xml = make_document(
        "x",
        "<Cli><Op/><Op/></Cli>",
        "<Cl",
        "<Cli><Op/><Op/></Cli></Doc3040>",
        "<Cli/>",
        "</Doc3040>",
    )
    (tmp_path / "stray.xml").write_text(malformed_xml)
    (tmp_path / "bytes.xml").write_bytes(
        b'<Doc3040><Cli Cd="\xff"/>\n<Cli/>\n\xff\n</Doc3040>'
    )
    (tmp_path / "line.xml").write_text(
        "<Doc3040><Cli/><!-- c --><Cli><Op/></Cli></Doc3040><!-- end -->"
    )
    (tmp_path / "cut.xml").write_text('<Doc3040 TotalCli="3">\n<Cli/>\n')
    parsed = parse_files(spark, str(tmp_path))
    rejected = [
        "x\n",
        "<Cl\n",
        "<Cli><Op/><Op/></Cli></Doc3040>\n",
        "</Doc3040>\n",
        '<Cli Cd="\ufffd"/>\n',
        "\ufffd\n",
    ]
    assert_same_rows(
        parsed.rejected.select("block_text"), [(text,) for text in rejected]
    )
    counts_by_file = dict(
        collect_tuples(parsed.operations.groupBy("file_name").count())
    )
    assert counts_by_file == {
        "stray.xml": 3,
        "bytes.xml": 1,
        "line.xml": 2,
        "cut.xml": 1,
    }
    assert collect_tuples(
        parsed.headers.filter("NOT closed"), "file_name", "blocks"
    ) == [("cut.xml", 1)]


def test_single_pass_yields_headers_operations_and_rejected_blocks(spark, tmp_path):
    (tmp_path / "a.xml").write_text(
        make_document("<Cli", '<Cli Cd="a"><Op/></Cli>', '<Cli Cd="a & b"/>')
    )
    (tmp_path / "b_20260630.xml").write_text(
        make_document(root='<Doc3040 NomeResp="A &amp; B">')
    )
    parsed = parse_files(spark, str(tmp_path))
    assert_same_rows(
        parsed.headers.select("dt_data", "nomeresp"),
        [("2026-05", None), ("20260630", "A & B")],
    )
    assert collect_tuples(
        parsed.operations, "file_name", "dt_data", "cd", "op_pos"
    ) == [("a.xml", "2026-05", "a", 0)]
    assert_same_rows(
        parsed.rejected.select("block_text"), [("<Cli\n",), ('<Cli Cd="a & b"/>\n',)]
    )


def test_parses_multi_megabyte_block_without_truncation(spark):
    operations_xml = "".join(
        f'<Op Contrt="{i}" Cosif="{"x" * 500}"><Sicor/></Op>' for i in range(5000)
    )
    staged_df = stage_blocks(
        make_archive_df(
            spark, "register_blocks", [{"block_text": f"<Cli>{operations_xml}</Cli>"}]
        )
    )
    assert collect_tuples(staged_df, "op_pos", "contrt") == [
        (i, str(i)) for i in range(5000)
    ]


def test_well_formed_block_is_exactly_one_client_element(spark):
    accepted = ["<Cli/>", " \n<Cli></Cli >\n", "<Cli Other='1'><Unknown/></Cli>"]
    rejected = [
        "",
        "<cli/>",
        "<Cli/><Cli/>",
        "<Cli></Cli><Cli></Cli>",
        "x<Cli/>",
        "<Cli/>x",
        "<Op/>",
        "<Cli/></Cli>",
    ]
    blocks_df = make_archive_df(
        spark, "register_blocks", [{"block_text": text} for text in accepted + rejected]
    )
    actual = dict(
        collect_tuples(mark_well_formed(blocks_df), "block_text", "well_formed")
    )
    assert actual == {text: text in accepted for text in accepted + rejected}


def test_quarantine_contains_exactly_the_malformed_blocks(spark, data_dir):
    file_names = {
        file["file_id"]: file["file_name"]
        for file in read_table_rows(data_dir, "register_files")
    }
    expected = [
        (block["block_id"], file_names.get(block["file_id"]), block["block_text"])
        for block in read_table_rows(data_dir, "register_blocks")
        if plain_xml.parse(block["block_text"]) is None
    ]
    rows = source.xml_malformed_quarantine(spark, data_dir).collect()
    assert expected and all(row.reason for row in rows)
    assert_same_rows([row[:3] for row in rows], expected)


def test_layout_drift_matches_reference_parser(spark, data_dir, caplog):
    drift_block_ids = defaultdict(list)

    def collect_drift(block, node, element):
        known_children = {child.tag: child for child in element.children}
        for name in set(node.attrib) - set(element.attributes):
            drift_block_ids[block["file_id"], node.tag, "attribute", name].append(
                block["block_id"]
            )
        for child in node:
            if child.tag in known_children:
                collect_drift(block, child, known_children[child.tag])
            else:
                drift_block_ids[
                    block["file_id"], node.tag, "element", child.tag
                ].append(block["block_id"])

    for block, tree in read_parsed_blocks(data_dir):
        collect_drift(block, tree, CLIENT)
    with caplog.at_level(logging.WARNING):
        report_df = source.layout_drift_report(spark, data_dir)
    assert "outside the layout" in caplog.text
    assert_same_rows(
        report_df,
        [
            (*key, len(ids), len(set(ids)), min(ids))
            for key, ids in drift_block_ids.items()
        ],
    )


def test_stages_and_losses_match_reference_parser(spark, data_dir):
    def parse_amount(text):
        try:
            return Decimal((text or "0").replace(",", ".")).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        except InvalidOperation:
            return 0

    expected = []
    for block, tree in read_parsed_blocks(data_dir):
        for op_pos, operation in enumerate(tree.findall("Op")):
            key = (block["block_id"], op_pos)
            contract = operation.get("Contrt")
            for pos, stage in enumerate(
                operation.findall("ContInstFinRes4966/Estagio")
            ):
                expected.append(
                    (
                        *key,
                        "Estagio",
                        pos,
                        contract,
                        stage.get("Motivo"),
                        stage.get("DtAlocacao"),
                        None,
                    )
                )
            for pos, loss in enumerate(operation.findall("ContInstFinRes4966/Perda")):
                loss_amount = parse_amount(loss.get("VlrPerda"))
                expected.append(
                    (
                        *key,
                        "Perda",
                        pos,
                        contract,
                        loss.get("MotPerda"),
                        None,
                        loss_amount,
                    )
                )
    assert_same_rows(source.stage_and_loss_rows(spark, data_dir), expected)


def test_operation_xml_roundtrip_matches_reference_parser(spark, data_dir):
    operations_by_id = {
        row.op_id: row for row in QueryInputs(spark, data_dir).operations().collect()
    }
    columns_by_tag = {
        element.tag: get_output_columns(element) for element in OPERATION.walk()
    }
    expected = []
    for op_id, text in delivery.operation_xml_fragments(spark, data_dir).collect():
        tree = plain_xml.parse(text, "Op")
        if tree is None:
            expected.append((op_id, False, *[None] * 6))
            continue
        parsed_values = {
            columns_by_tag[node.tag][name]: value
            for node in tree.iter()
            for name, value in node.items()
        }
        mismatch_count = sum(
            value != operations_by_id[op_id][column]
            for column, value in parsed_values.items()
        )
        reported_values = map(
            parsed_values.get, ("ipoc", "contrt", "info_ident", "gar_ident")
        )
        expected.append(
            (op_id, True, *reported_values, len(parsed_values), mismatch_count)
        )
    assert_same_rows(audits.xml_roundtrip_check(spark, data_dir), expected)
