"""Test checks and reports on small synthetic inputs, with hand-computed expected rows for each rule's edge cases."""

from __future__ import annotations

import hashlib
from datetime import datetime
from decimal import Decimal

import pytest

from creditflow.queries import audits, delivery, reports, rules, source, validation
from creditflow.sources.archive import SCHEMAS
from tests.support import (
    assert_same_rows,
    make_extract_line,
    make_staged_rows,
    write_archive,
)

JANUARY = "20260131"
FEBRUARY = "20260228"
MARCH = "20260331"
LATER = datetime(2026, 5, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on staged operations, delivered lines (numbered from 1), extract lines and other tables."""

    def run_query(query, operations=(), lines=(), extract=(), **tables):
        tables["credit_ops"] = make_staged_rows(*operations)
        tables["delivered_lines"] = [
            {"line_id": line_id, **line} for line_id, line in enumerate(lines, start=1)
        ]
        tables["account_lines"] = [
            {"line_id": 1, "file_name": "a", "line_text": text} for text in extract
        ]
        return query(spark, write_archive(tmp_path, tables))

    return run_query


def make_document_rows(name, *lines, route="RUNON"):
    return [
        {
            "doc_name": name,
            "producer": name,
            "route": route,
            "dt_data": MARCH,
            "line_text": line,
        }
        for line in lines
    ]


def due(amount, **fields):
    return {"venc": {"v110": str(amount)}, **fields}


def make_staged_operation(stage, *allocations, **fields):
    allocation_records = [
        {"motivo": reason, "dtalocacao": month} for reason, month in allocations
    ]
    return {"cont": {"estinstfin": stage, "estagio": allocation_records}, **fields}


def test_id_prefixes_are_validated_after_first_header_with_institution_id(run):
    lines = make_document_rows(
        "a",
        '<Op IPOC="22222222 before the header">',
        "<Doc3040>",
        '<Doc3040 CNPJ="11111111">',
        '<Doc3040 CNPJ="22222222">',
        *(
            f'<Op IPOC="{ipoc}">'
            for ipoc in ("11111111x", "2222222", "22222222", " 11111111")
        ),
        "<Op>",
    )
    result_df = run(
        validation.check_id_prefix,
        lines=lines + make_document_rows("no header", '<Op IPOC="22222222">'),
    )
    assert_same_rows(
        result_df, [(7, "a", "11111111", "22222222"), (8, "a", "11111111", " 11111111")]
    )


def test_declared_stage_requires_complete_allocation_or_exit(run):
    stage_line = '<ContInstFinRes4966 EstInstFin="">'
    lines = make_document_rows(
        "a",
        *(stage_line, "</Op>"),
        *(
            '<Op Contrt="halves">',
            stage_line,
            '<Estagio Motivo="1"/>',
            '<Estagio DtAlocacao="1"/>',
            "</Op>",
        ),
        *("<Op>", '<Inf Tp=" 0301"/>', stage_line, "</Op>"),
        *('<Op Contrt="exit">', '<Inf Tp="0399"/>', stage_line, "</Op>"),
        *(
            '<Op Contrt="empty values">',
            stage_line,
            '<Estagio Motivo="" DtAlocacao=""/>',
            "</Op>",
        ),
        *('<Op Contrt="never closed">', stage_line),
    )
    result_df = run(validation.check_missing_stage, lines=lines)
    assert_same_rows(
        result_df, [(2, "a", None, None), (7, "a", 3, "halves"), (11, "a", 8, None)]
    )


def test_small_client_check_sums_plain_decimal_amounts_per_block(run):
    lines = make_document_rows(
        "a",
        "</Cli>",
        *(
            '<Cli Cd="1">',
            '<Venc v20="199.99" v40="5,00" v60=" 5" other="5"/>',
            "</Cli>",
            '<Venc v1="1"/>',
            "</Cli>",
        ),
        *('<Cli Cd="1">', '<Venc v20="300"/>', '<Venc v999="-100"/>', "</Cli>"),
        *('<Cli Cd="exit">', '<Inf Tp="0301"/>', "</Cli>"),
        *("<Cli>", '<Inf Tp=" 0301"/>', "</Cli>"),
        '<Cli Cd="never closed">',
    )
    expected = [
        (1, "a", None, None, 0),
        (4, "a", 2, "1", Decimal("199.99")),
        (16, "a", 14, None, 0),
    ]
    assert_same_rows(run(validation.check_small_clients, lines=lines), expected)


def test_blocked_account_check_uses_only_extract_and_exact_modality(run):
    extract = [
        make_extract_line("status", "Ay"),
        make_extract_line("status", "BA"),
        make_extract_line("six", days="00006"),
    ]
    extract += [make_extract_line("five", days="00005")]
    operation_lines = [
        f'<Op Contrt="{account}" Mod="1904">'
        for account in (" status", "six", "six", "five", "listed")
    ]
    lines = make_document_rows(
        "a", *operation_lines, '<Op Contrt="six" Mod="1904 ">', '<Op Contrt="six">'
    )
    result_df = run(
        validation.check_blocked_survivors,
        (),
        lines,
        extract,
        blocked_list=[{"num_cta_catao": "listed"}],
    )
    assert_same_rows(result_df, [(1, "a", "status"), (2, "a", "six"), (3, "a", "six")])


def test_logs_warning_when_document_does_not_match_extract(run, caplog):
    extract = [make_extract_line("off", flag="S")] * 2 + [
        make_extract_line("late", "BA"),
        make_extract_line("x", org="999"),
        "",
    ]
    lines = [
        *make_document_rows(
            "fine", '<Op Contrt="off">', '<Op Contrt="off">', "<Op>", route="RUNOFF"
        ),
        *make_document_rows("unflagged", '<Op Contrt="late">', route="RUNOFF"),
        *make_document_rows("unknown", '<Op Contrt="0off">'),
        *make_document_rows("idle", "<Doc3040>"),
    ]
    expected = [
        ("fine", "RUNOFF", 5, 2, 1, 1, 3, 2, 2, "ok"),
        ("unflagged", "RUNOFF", 5, 2, 1, 1, 1, 1, 0, "no_match"),
        ("unknown", "RUNON", 5, 2, 1, 1, 1, 0, 0, "no_match"),
        ("idle", "RUNON", 5, 2, 1, 1, 0, 0, 0, "ok"),
    ]
    assert_same_rows(run(validation.extract_match_check, (), lines, extract), expected)
    run(validation.delivery_validation_run, (), lines, extract)
    assert caplog.text.count("status=no_match, documents=2") == 2


def test_review_sample_selects_twenty_lowest_hashes_common_to_both_systems(run):
    common_lines = [
        f' <Op Contrt="{contract_id}" Mod="1">' for contract_id in range(25)
    ]
    legacy_rows = make_document_rows(
        "legacy",
        *common_lines,
        '<Op Contrt=" x " Mod="2" CEP="1">',
        '<Op Contrt="x" Mod="2">',
    )
    new_rows = make_document_rows(
        "new",
        *common_lines,
        *common_lines,
        '<Op Contrt="x" Mod="2">',
        '<Op Contrt="y" Mod="2">',
        route="RUNOFF",
    )
    sampled_ids = sorted(
        range(25), key=lambda contract_id: hashlib.sha256(b"%d" % contract_id).digest()
    )[:20]
    expected = [
        (MARCH, "1", str(i), 25, common_lines[i][1:], common_lines[i][1:])
        for i in sampled_ids
    ]
    expected += [
        (
            MARCH,
            "2",
            "x",
            1,
            '<Op Contrt=" x " Mod="2" CEP="1">',
            '<Op Contrt="x" Mod="2">',
        )
    ]
    assert_same_rows(
        run(validation.legacy_review_sample, lines=legacy_rows + new_rows), expected
    )


def test_modality_missing_in_either_month_defaults_to_zero(run):
    operations = [
        *(due(100, modalidade="a"), due(40, modalidade="gone", contrt="off")),
        *(
            due(100, modalidade="a", dt_data=FEBRUARY),
            due(25, modalidade="a", dt_data=FEBRUARY),
        ),
        *(
            due(7, dt_data=FEBRUARY),
            due(9, modalidade="1904", contrt="late", dt_data=FEBRUARY),
        ),
    ]
    extract = [make_extract_line("off", flag="S"), make_extract_line("late", "BA")]
    expected = [
        (FEBRUARY, "RUNON", "a", 2, 1, 125, 100, 0.25),
        (FEBRUARY, "RUNOFF", "gone", 0, 1, 0, 40, -1.0),
        (FEBRUARY, "RUNON", None, 1, 0, 7, 0, None),
    ]
    assert_same_rows(
        run(reports.modality_month_change, operations, extract=extract), expected
    )


def test_turnover_classifies_operations_by_latest_record(run):
    exit_info = [{"tp": "0101"}, {"tp": " 0301"}]
    operations = [
        *(
            due(1, ipoc="exits", inf=exit_info),
            due(2, ipoc="back", loaded_at=LATER),
            due(3, ipoc="back", inf=exit_info),
        ),
        *(
            due(4, ipoc=" stays "),
            due(5, ipoc="stays", dt_data=FEBRUARY),
            due(6, ipoc=" ", dt_data=FEBRUARY),
        ),
        *(due(7, ipoc="stays", dt_data=MARCH), due(8, ipoc="back", dt_data=MARCH)),
    ]
    expected = [
        (FEBRUARY, "exits", "exited", 1, 1),
        (FEBRUARY, "back", "vanished", 2, 2),
    ]
    assert_same_rows(
        run(reports.operation_turnover, operations),
        [*expected, (MARCH, "back", "entered", 8, 8)],
    )


def test_stage_shares_count_only_operations_present_in_both_months(run):
    previous_ops = [
        make_staged_operation("1", ipoc=ipoc, vlrcontbr="999")
        for ipoc in ("a", "b", "c", "d", "gone")
    ]
    stage_by_ipoc = {"a": " 2 ", "b": "2", "c": "2", "d": " ", "new": "3"}
    current_ops = [
        make_staged_operation(stage, ipoc=ipoc, dt_data=FEBRUARY, vlrcontbr="1,5")
        for ipoc, stage in stage_by_ipoc.items()
    ]
    expected = [
        (FEBRUARY, "1", "2", 3, Decimal("4.5"), 0.75),
        (FEBRUARY, "1", "none", 1, Decimal("1.5"), 0.25),
    ]
    assert_same_rows(
        run(reports.stage_migration_matrix, previous_ops + current_ops), expected
    )


def test_top_100_clients_report_breaks_ties_by_id_and_computes_share_of_overall_total(
    run,
):
    operations = [due(1, cd=f"c{i:03d}") for i in range(150)]
    operations += [
        due(20, cd="z"),
        due(30, cd=" z "),
        due(999, cd=" "),
        due(0, cd="only", dt_data=FEBRUARY),
    ]
    expected = [(JANUARY, i + 2, f"c{i:03d}", 1, 1, 0.005) for i in range(99)]
    expected += [(JANUARY, 1, "z", 2, 50, 0.25), (FEBRUARY, 1, "only", 1, 0, None)]
    assert_same_rows(run(reports.largest_client_balances, operations), expected)


def test_flags_clients_below_threshold_only_due_to_route_split(run):
    operations = [
        *(
            due(150, cd="split"),
            due(50, cd="split", contrt="off"),
            due(200, cd="enough"),
            due(1),
        ),
        *(
            due(10, cd="small", inf=[{"tp": " 0301"}]),
            due(5, cd="small", contrt="off", inf=[{"tp": "0301"}]),
        ),
    ]
    expected = [("split", "RUNON", 150, 200, True), ("split", "RUNOFF", 50, 200, True)]
    expected += [("small", "RUNON", 10, 15, False)]
    result_df = run(
        reports.split_client_threshold,
        operations,
        extract=[make_extract_line("off", flag="S")],
    )
    assert_same_rows(result_df, [(JANUARY, *row) for row in expected])


def test_legacy_deduplication_drops_later_duplicates_with_either_exact_type_code(run):
    type_code_lists = (["0310"], [None, "0399"], ["0310 "], ["0101", "0310"])
    operations = [
        {"contrt": "a", "inf": [{"tp": tp} for tp in type_codes]}
        for type_codes in type_code_lists
    ]
    operations += [
        {"contrt": "a "},
        {"contrt": "a", "modalidade": ""},
        {"contrt": " "},
        {"contrt": " "},
    ]
    expected = [
        (op_id, JANUARY, "a", None, 4, op_id, op_id == 2) for op_id in (1, 2, 3, 4)
    ]
    assert_same_rows(run(audits.duplicate_operation_report, operations), expected)


def test_backfill_source_is_latest_prior_complete_record_with_same_stage(run):
    operations = [
        *(
            make_staged_operation("1", ("late", "2026-01"), ipoc="a", loaded_at=LATER),
            make_staged_operation("1", ("early", "2026-01"), ipoc="a"),
        ),
        make_staged_operation(
            "2", ("other stage", "2026-02"), ipoc="a", dt_data=FEBRUARY
        ),
        make_staged_operation("1", ("same date", "2026-03"), ipoc="a", dt_data=MARCH),
        make_staged_operation(
            " 1", ("first", " "), ("second", "2026-03"), ipoc=" a", dt_data=MARCH
        ),
        *(
            make_staged_operation("1", ipoc="b"),
            make_staged_operation("1", ipoc="exit", inf=[{"tp": "0301"}]),
            make_staged_operation(" ", ipoc="no stage"),
        ),
    ]
    expected = [(5, MARCH, 1, "late", "2026-01"), (6, JANUARY, None, None, None)]
    assert_same_rows(run(audits.missing_stage_worklist, operations), expected)


def test_rewritten_ids_collide_only_within_one_document_and_for_different_source_ids(
    run,
):
    reneg_fields = {"contrt": "agreed", "cd": "7", "tp": "1"}
    operations = [
        {"ipoc": "a", **reneg_fields},
        {"ipoc": "b", **reneg_fields},
        {"ipoc": "b", **reneg_fields},
    ]
    operations += [
        {"ipoc": ipoc}
        for ipoc in ("11111111x", "22222222x", "11111111y", "11111111y", " ", "")
    ]
    operations += [{"ipoc": "33333333x", "dt_data": FEBRUARY}]
    reneg_rows = [
        {
            "num_oper": "agreed",
            "num_contr": "5",
            "ind_reneg": "2",
            "num_orgnz": "212",
            "hor_atulz": "2026-06-01",
        }
    ]
    expected = [
        (JANUARY, "RUNON", "09516419029917000000000000005", 2, 3, 3),
        (JANUARY, "RUNON", "09516419x", 2, 2, 0),
    ]
    assert_same_rows(
        run(audits.operation_id_collisions, operations, reneg_dump=reneg_rows), expected
    )


def test_source_file_is_complete_when_block_count_matches_and_all_blocks_parse(run):
    prologs = [
        f'<Doc3040 TotalCli="{declared_count}">'
        for declared_count in (" 1", "2", "3", "many")
    ]
    files = [
        {"file_id": file_id, "file_name": MARCH, "prolog": prolog}
        for file_id, prolog in enumerate(prologs)
    ]
    block_specs = [
        (0, "<Cli/>"),
        (1, "<Cli/>"),
        (1, "<Cli"),
        (2, "<Cli/>"),
        (9, "<Cli/>"),
    ]
    blocks = [
        {"block_id": i, "file_id": file_id, "block_text": text}
        for i, (file_id, text) in enumerate(block_specs)
    ]
    result_df = run(
        source.source_count_check, register_files=files, register_blocks=blocks
    )
    expected = [
        (0, 1, 1, 0, True),
        (1, 2, 2, 1, False),
        (2, 3, 1, 0, False),
        (3, None, 0, 0, False),
    ]
    assert_same_rows(result_df.drop("file_name", "dt_data"), expected)


def test_audit_lines_match_written_file(run):
    operations = [
        {"contrt": "agreed", "inf": [{"cd": "a\r\n\nCd;CD_2_alterado"}]},
        {"dt_data": FEBRUARY},
    ]
    reneg_rows = [
        {
            "num_oper": "agreed",
            "ind_reneg": "2",
            "num_orgnz": "212",
            "hor_atulz": "2026-06-01",
        }
    ]
    expected = [(date, True, "Cd;CD_2_alterado") for date in (JANUARY, FEBRUARY)]
    expected += [(JANUARY, False, line) for line in (";a\r", "", "Cd;CD_2_alterado")]
    assert_same_rows(
        run(delivery.reneg_audit_write, operations, reneg_dump=reneg_rows), expected
    )


def test_route_partition_stores_all_operation_columns(spark, run):
    routed_df = run(
        rules.route_split,
        [due(7, contrt="off", ipoc="x")],
        extract=[make_extract_line("off", flag="S")],
    )
    (file_path,) = routed_df.inputFiles()
    stored_row = spark.read.parquet(file_path).first()
    assert f"/route=RUNOFF/dt_data={JANUARY}/" in file_path and (
        stored_row.ipoc,
        stored_row.venc.v110,
    ) == ("x", "7")
    assert {*stored_row.asDict(), "dt_data"} >= set(SCHEMAS["credit_ops"].names)
