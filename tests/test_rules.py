"""Unit tests for flattening, lookups and business rules. All IDs are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from creditflow.operators.flatten import with_amounts
from creditflow.operators.fragments import with_operation_xml
from creditflow.operators.lookups import derive_lookups
from creditflow.operators.matching import enrich_with_lookups
from creditflow.operators.renegotiations import active_agreements
from creditflow.operators.rules import apply_rules, transfer_runon_operations
from creditflow.operators.totals import modality_sums
from creditflow.queries.inputs import LOOKUP_SOURCES
from creditflow.settings import (
    Institution,
    RenegotiationMode,
    RenegotiationPolicy,
    Settings,
)
from tests.support import (
    assert_same_rows,
    make_extract_line,
    make_flat_operations,
    make_archive_df,
    collect_tuples,
)

POLICY = RenegotiationPolicy(as_of=date(2026, 3, 7))
ACCOUNT = "0000000000000000042"


def make_agreement(contract: str, **overrides: str | None) -> dict:
    row = {
        "num_oper": contract,
        "num_contr": "81",
        "ind_reneg": "2",
        "num_orgnz": "212",
        "hor_atulz": "2026-03-01",
    }
    return {**row, **overrides}


def evaluate_rules(spark, operations, policy=POLICY, **lookup_rows):
    raw_dfs = {
        name: make_archive_df(spark, table, lookup_rows.get(name, []))
        for name, table in LOOKUP_SOURCES.items()
    }
    lookups = derive_lookups(raw_dfs, Settings(renegotiation=policy))
    return apply_rules(
        enrich_with_lookups(make_flat_operations(spark, *operations), lookups), policy
    ).orderBy("op_id")


def test_flatten_takes_first_non_null_value_per_child_field(spark):
    infos = [
        None,
        {"tp": "0101"},
        {"cd": "", "tp": "0202", "ident": "second"},
        {"cd": "third"},
    ]
    flat_df = make_flat_operations(spark, {"inf": infos, "gar": []}, {})
    assert collect_tuples(flat_df, "info_cd", "info_tp", "info_ident", "gar_tp") == [
        ("", "0101", "second", None),
        (None,) * 4,
    ]


def test_maturity_buckets_fall_back_to_legacy_layout_only_when_null(spark):
    legacy_infos = [
        {"cd": " 20", "valor": "1,5"},
        {"cd": "40", "valor": "2"},
        {"cd": "60"},
        {"cd": "60", "valor": "4"},
    ]
    flat_df = make_flat_operations(
        spark,
        {
            "venc": {"v40": "", "v80": "8"},
            "inf": legacy_infos,
            "cont": {"vlrcontbr": "9"},
        },
    )
    assert collect_tuples(flat_df, "v20", "v40", "v60", "balance", "vlrcontbr") == [
        ("1,5", "", None, Decimal("9.5"), "9")
    ]


def test_operation_xml_has_required_order_and_indentation(spark):
    full_operation = {
        "modalidade": "0204",
        "ipoc": "A&B",
        "cep": " ",
        "vlrcontbr": "1",
        "cont": {
            "estinstfin": "2",
            "estagio": [{"motivo": "201"}, {"motivo": "dropped"}],
        },
        "inf": [{"tp": "0101", "cd": "K"}],
        "gar": [{"tp": "0901"}],
        "venc": {"v330": "3", "v20": "2"},
    }
    flat_df = make_flat_operations(
        spark,
        full_operation,
        {"cont": {"tje": "1", "estagio": [{}]}},
        {"venc": {"v20": " "}, "cont": {}},
    )
    assert [
        text for (text,) in collect_tuples(with_operation_xml(flat_df), "op_xml")
    ] == [
        '<Op IPOC="A&amp;B" Mod="0204">\n'
        '  <Venc v20="2" v330="3"/>\n'
        '  <Gar Tp="0901"/>\n'
        '  <Inf Cd="K" Tp="0101"/>\n'
        '  <ContInstFinRes4966 EstInstFin="2">\n'
        '   <Estagio Motivo="201"/>\n'
        "  </ContInstFinRes4966>\n"
        " </Op>",
        '<Op>\n  <ContInstFinRes4966 TJE="1"></ContInstFinRes4966>\n </Op>',
        "<Op></Op>",
    ]


def test_only_recent_agreements_of_configured_organisation_are_active(spark):
    agreements = [
        make_agreement("inside", hor_atulz="2026-01-02"),
        make_agreement("on the edge", hor_atulz="2026-01-01"),
        make_agreement("not agreed", ind_reneg="1"),
        make_agreement("not ours", num_orgnz="213"),
        make_agreement("undated", hor_atulz="?"),
        make_agreement("twice", num_contr="1", hor_atulz="2026-02-01"),
        make_agreement("twice", num_contr=None),
        make_agreement("twice", num_contr="3", val_tot_reneg="1,5"),
    ]
    active_df = active_agreements(
        make_archive_df(spark, "reneg_dump", agreements), POLICY
    ).select("contract", "new_contract", "amount")
    assert_same_rows(
        active_df, [("inside", "000000000000081", 0), ("twice", "000000000000003", 0)]
    )


def test_write_offs_are_reclassified_as_exits_unless_renegotiated(spark):
    def make_operation(contract, info_type, quantity):
        return {
            "contrt": contract,
            "inf": [{"cd": "K", "tp": info_type, "qtd": quantity}],
        }

    cases = [
        ("a", " 0316", "2 "),
        ("agreed", "0316", "2"),
        ("b", "0316", "02"),
        ("c", "0310", "2"),
    ]
    result_df = evaluate_rules(
        spark,
        [make_operation(*case) for case in cases],
        reneg=[make_agreement("agreed")],
    )
    assert collect_tuples(
        result_df, "written_off", "info_tp", "info_cd", "info_qtd"
    ) == [
        (True, "0301", None, None),
        (False, "0316", "K", "2"),
        (False, "0316", "K", "02"),
        (False, "0310", "K", "2"),
    ]


def test_agreement_id_replaces_operation_id(spark):
    operations = [
        {"contrt": "agreed", "tp": " 1", "cd": " 111 "},
        {"contrt": "agreed", "tp": "2", "cd": "111", "detcli": "22222222000199"},
        {"contrt": "agreed", "ipoc": "lost"},
        {"contrt": "other", "ipoc": "kept"},
    ]
    assert collect_tuples(
        evaluate_rules(spark, operations, reneg=[make_agreement("agreed")]), "ipoc"
    ) == [
        ("0951641902991111000000000000081",),
        ("095164190299122222222000000000000081",),
        (None,),
        ("kept",),
    ]


def test_info_element_mode_writes_agreement_to_info_fields(spark):
    result_df = evaluate_rules(
        spark,
        [{"contrt": "agreed", "tp": "1", "cd": "111", "ipoc": "kept"}],
        replace(POLICY, mode=RenegotiationMode.INFO_ELEMENT),
        reneg=[make_agreement("agreed", val_tot_reneg="12.5")],
    )
    assert collect_tuples(
        result_df, "ipoc", "info_cd", "info_ident", "info_valor", "info_qtd"
    ) == [("kept", "0951641902991111000000000000081", "0299", "12.50", "2")]


def test_special_feature_rule_is_applied_before_write_off_rule(spark):
    operations = [
        {"caracespecial": "19", "inf": [{"tp": "0310"}], "venc": {"v330": "0"}},
        {"caracespecial": "19", "inf": [{"tp": "0310"}]},
        {"caracespecial": "19", "inf": [{"tp": " 0316", "qtd": "2"}]},
    ]
    assert collect_tuples(evaluate_rules(spark, operations), "caracespecial") == [
        ("19;11",),
        (None,),
        ("19",),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_duplicate_and_conflicting_lookup_rows_do_not_cause_join_fanout(
    spark, set_conf, broadcast_limit
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    operations = [
        {"cd": "A", "tp": "1", "contrt": ACCOUNT + "1904", "modalidade": "1904 "},
        {"cd": "B", "tp": "1", "contrt": ACCOUNT, "modalidade": "0204"},
        {},
    ]
    result_df = evaluate_rules(
        spark,
        operations,
        accounts=[
            {"line_text": make_extract_line(ACCOUNT, days="00006")},
            {"line_text": make_extract_line(ACCOUNT)},
        ],
        runoff=[
            {"conta": "42", "flag": "0"},
            {"conta": "42"},
            {"conta": " 42", "flag": "1"},
            {},
        ],
        blocked=[{"num_cta_catao": ACCOUNT}, {}],
        substitution=[
            {"cd": "A", "cdtratado": "Y"},
            {"cd": "A", "cdtratado": "X"},
            {"cdtratado": "Z"},
        ],
        exclusion=[
            {"cd": "A"},
            {"cd": "A", "contrt": ACCOUNT},
            {"cd": "B", "contrt": ""},
            {},
        ],
    )
    assert collect_tuples(result_df, "cd_1", "blocked", "route", "excluded") == [
        ("X", True, "RUNOFF", True),
        ("B", False, "RUNOFF", False),
        (None, False, "RUNON", False),
    ]


def test_transfers_only_runon_operations_to_receiving_institution(spark):
    operations = [
        {"ipoc": "99999999rest "},
        {"ipoc": "123"},
        {"ipoc": " "},
        {"ipoc": "99999999", "contrt": ACCOUNT},
    ]
    result_df = transfer_runon_operations(
        evaluate_rules(spark, operations, runoff=[{"conta": "42"}]),
        Institution(" 12345678000190", "7"),
    )
    assert collect_tuples(result_df, "ipoc", "cep") == [
        ("12345678rest ", "7"),
        ("12345678", "7"),
        (" ", "7"),
        ("99999999", None),
    ]


def test_rejects_short_institution_id():
    with pytest.raises(ValueError, match="8 characters"):
        Institution("123")


def test_modality_sums_include_both_routes_and_groups_without_amounts(spark):
    operations = [
        {"modalidade": "1", "vlrcontr": "1,10", "venc": {"v330": "5"}},
        {"modalidade": "1", "vlrcontr": "2.20", "contrt": ACCOUNT},
        {},
    ]
    sums_df = modality_sums(
        with_amounts(evaluate_rules(spark, operations, runoff=[{"conta": "42"}]))
    )
    assert_same_rows(
        sums_df.select("dataset", "modalidade", "vlrcontr", "v330"),
        [
            ("FIS", "1", Decimal("3.3"), 5),
            ("RUNON", "1", Decimal("1.1"), 5),
            ("RUNOFF", "1", Decimal("2.2"), 0),
            ("FIS", None, 0, 0),
            ("RUNON", None, 0, 0),
        ],
    )
