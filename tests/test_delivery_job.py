"""End-to-end tests for the monthly job and CLI on real files. Clients, contacts and the malformed block are synthetic."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from creditflow.cli import main
from creditflow.layout import ROUTES
from creditflow.operators.documents import headers_by_date
from creditflow.operators.lookups import LOOKUP_TABLES, derive_lookups
from creditflow.plans.control_totals import control_totals, run_with_control_totals
from creditflow.plans.delivery import DeliveryJob
from creditflow.plans.normalization import TruncatedSourceError, quarantine
from creditflow.quality.delivered_files import read_operations
from creditflow.quality.extract_checks import check_extract_coverage
from creditflow.quality.schema_validation import SchemaValidationError, load_bundled_xsd
from creditflow.queries.delivery import delivery_retention_run
from creditflow.queries.inputs import QueryInputs
from creditflow.queries.validation import delivery_self_check
from creditflow.queries.validation_sql import DELIVERY_VALIDATION_RUN
from creditflow.session import WIDE_ROW_CONF
from creditflow.settings import AccountPolicy, RenegotiationPolicy, Settings
from creditflow.sinks.delivery_folder import DeliveryFolder
from creditflow.sinks.tables import is_current, list_partition_dates, write_table
from creditflow.sources.lookup_files import LookupFiles
from creditflow.sources.register import parse_files
from creditflow.storage import scratch_scope, get_checkpoint_folder
from tests.plain_xml import database
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    make_extract_line,
    count_scanned_rows,
    read_table_rows,
    collect_tuples,
    write_archive,
)

DATE = "20260531"
SOURCE_XML = """<?xml version="1.0" encoding="UTF-8"?>
<Doc3040 CNPJ="99100273" DtBase="2026-05" TotalCli="77" NomeResp="A &amp; B" TelResp="">
<Cli Cd="1" Tp="1" TpCtrl="1">
 <Op IPOC="99100273a" Contrt="on" Mod="0204" VlrContr="10,50"><Inf Cd="K"/><Venc v110="300"/></Op>
 <Op IPOC="99100273b" Contrt="off" Mod="0204" CEP="1" VlrContr="2"><Venc v110="400"/></Op>
 <Op IPOC="99100273c" Contrt="late" Mod="1904" VlrContr="4"/>
</Cli>
<Cli Cd="broken"><Op></Cli>
<Cli Cd="1" Tp="1" TpCtrl="01"><Op IPOC="99100273d" Contrt="agreed" Mod="0101"><Inf Cd="old"/></Op></Cli>
</Doc3040>
"""
RUNON_DOCUMENT = """<?xml version="1.0" encoding="UTF-8"?>
<Doc3040 DtBase="2026-05" CNPJ="09516419" TotalCli="1" NomeResp="A &amp; B">
<Cli Cd="1" Tp="1" TpCtrl="01">
 <Op IPOC="09516419029911000000000000007" Contrt="agreed" Mod="0101" CEP="05317020">
  <Inf Cd="old"/>
 </Op>
 <Op IPOC="09516419a" Contrt="on" Mod="0204" CEP="05317020" VlrContr="10,50">
  <Venc v110="300"/>
  <Inf Cd="K"/>
 </Op>
</Cli>
</Doc3040>
"""
RUNOFF_DOCUMENT = """<?xml version="1.0" encoding="UTF-8"?>
<Doc3040 DtBase="2026-05" CNPJ="99100273" TotalCli="1" NomeResp="A &amp; B">
<Cli Cd="1" Tp="1" TpCtrl="01">
 <Op IPOC="99100273b" Contrt="off" Mod="0204" CEP="1" VlrContr="2">
  <Venc v110="400"/>
 </Op>
</Cli>
</Doc3040>
"""
EXPECTED_METRICS = [
    (DATE, "RUNON", 1, 2, 1, Decimal("10.5"), 0),
    (DATE, "RUNOFF", 1, 1, 1, 2, 0),
]


@pytest.fixture
def job(spark, tmp_path) -> DeliveryJob:
    (tmp_path / f"register_{DATE}.xml").write_text(SOURCE_XML)
    (tmp_path / "accounts.txt").write_text(
        f"{make_extract_line('off', flag='S')}\n{make_extract_line('late', days='00030')}\n"
    )
    (tmp_path / "reneg.csv").write_text(
        "NUM_OPER,NUM_CONTR,IND_RENEG,NUM_ORGNZ,HOR_ATULZ\nagreed,7,2,212,2026-06-01\n"
    )
    settings = Settings(renegotiation=RenegotiationPolicy(as_of=date(2026, 6, 15)))
    return DeliveryJob(
        f"{tmp_path}/*.xml",
        LookupFiles.in_folder(spark, str(tmp_path)),
        f"{tmp_path}/out",
        settings,
    )


def read_delivered_files(job: DeliveryJob) -> dict[str, str]:
    return {
        path.name: path.read_text()
        for path in Path(job.folder.path).rglob("*")
        if path.is_file()
    }


def names(folder: str) -> set[str]:
    return {path.name for path in Path(urlparse(folder).path).iterdir()}


def test_run_delivers_expected_files_and_is_idempotent(spark, job):
    scratch_before = names(get_checkpoint_folder(spark))
    assert job.run(spark) == [DATE]
    files = read_delivered_files(job)
    assert files[f"register_runon_{DATE}.xml"] == RUNON_DOCUMENT
    assert files[f"register_runoff_{DATE}.xml"] == RUNOFF_DOCUMENT
    assert files[f"renegotiated_{DATE}.txt"] == "Cd;CD_2_alterado\n1;old\n"
    report = [
        line.split(";")[:2]
        for line in files[f"modality_total_fis_{DATE}.csv"].splitlines()
    ]
    assert report == [["modalidade", "vlrcontr"], ["0101", "0.00"], ["0204", "12.50"]]
    assert len(files) == 6 and len(names(f"{job.output}/datasets")) == 7
    assert (
        spark.read.parquet(f"{job.output}/quarantine").first().file_name
        == f"register_{DATE}.xml"
    )
    assert names(get_checkpoint_folder(spark)) == scratch_before and names(
        job.folder.path
    ) == {f"dt_data={DATE}"}

    assert_same_rows(job.summarize(spark, job.run(spark)), EXPECTED_METRICS)
    assert read_delivered_files(job) == files


def test_normalized_files_are_sorted_by_route_without_dictionary_encoding(
    spark, job, tmp_path
):
    operations = "".join(f'<Op Contrt="{account}"/>' for account in ("a", "off", "z"))
    clients = "".join(
        f'<Cli Cd="{client_id}">{operations}</Cli>\n' for client_id in range(50)
    )
    (tmp_path / f"register_{DATE}.xml").write_text(f"<Doc3040>\n{clients}</Doc3040>\n")
    job.normalize(spark)
    files = [
        pq.ParquetFile(path)
        for path in Path(job.tables["normalized"]).glob("dt_data=*/*.parquet")
    ]
    routes = [file.read(["route"])["route"].to_pylist() for file in files]
    assert sum(map(len, routes)) == 150 and all(
        file_routes == sorted(file_routes) for file_routes in routes
    )
    columns = [
        column
        for file in files
        for column in file.metadata.row_group(0).to_dict()["columns"]
    ]
    assert not any(column["has_dictionary_page"] for column in columns)


def test_run_applies_wide_row_conf_and_preserves_session_overrides(
    spark, set_conf, job
):
    session_conf = {"spark.sql.files.maxPartitionBytes": "7m"}
    set_conf(session_conf)

    def get_current_conf():
        return {
            name: value
            for name in WIDE_ROW_CONF
            if (value := spark.conf.get(name, None))
        }

    def failing_source():
        assert get_current_conf() == WIDE_ROW_CONF | session_conf
        raise OSError("stop")

    with pytest.raises(OSError, match="stop"):
        replace(job, source=failing_source).run(spark)
    assert get_current_conf() == session_conf


def test_sorted_part_files_concatenate_to_full_document(spark, set_conf, job):
    set_conf(LARGE_DATA_CONF)
    job = replace(job, single_file=False, keep_work=False, keep_audit=False)
    assert_same_rows(job.summarize(spark, job.run(spark)), EXPECTED_METRICS)
    parts = sorted(Path(job.folder.path).glob("*/content=RUNON/part-*"))
    assert (
        len(parts) > 1 and "".join(part.read_text() for part in parts) == RUNON_DOCUMENT
    )
    assert_same_rows(
        read_operations(spark, job.folder, [DATE]).select("route", "seq"),
        [("RUNON", 1), ("RUNON", 2), ("RUNOFF", 1)],
    )
    assert names(job.output) == {"delivery", "quarantine"}
    assert (
        main(
            [
                "validate",
                "--parts",
                job.folder.path,
                "--output",
                f"{job.output}/checked",
            ]
        )
        == 0
    )


def test_can_match_zero_padded_accounts_and_exclude_idle_clients(spark, job, tmp_path):
    padded_xml = SOURCE_XML.replace('"off"', '"00off"').replace('"late"', '"0late"')
    (tmp_path / f"register_{DATE}.xml").write_text(
        padded_xml.replace("</Doc3040>", '<Cli Cd="idle"/></Doc3040>')
    )
    job = replace(
        job,
        settings=replace(job.settings, accounts=AccountPolicy(zero_fill=True)),
        idle_clients=False,
    )
    job.deliver_documents(job.normalize(spark))
    assert sorted(read_delivered_files(job).values()) == [
        RUNON_DOCUMENT,
        RUNOFF_DOCUMENT.replace('"off"', '"00off"'),
    ]

    validate_args = [
        "validate",
        "--runoff",
        f"{job.folder.path}/*/*runoff*",
        "--accounts",
        f"{tmp_path}/accounts.txt",
    ]
    assert (
        main(
            [*validate_args, "--output", f"{tmp_path}/checked", "--zero-fill-accounts"]
        )
        == 0
    )


def test_resume_skips_source_only_when_normalized_table_is_complete(
    spark, job, tmp_path
):
    replace(job, deliver=False).run(spark)
    assert "delivery" not in names(job.output)
    (tmp_path / f"register_{DATE}.xml").write_text(
        SOURCE_XML.replace('Cd="1"', 'Cd="changed"')
    )
    resumed_job = replace(job, resume=True)
    assert resumed_job.normalize(spark).operations.first().cd == "1"

    Path(job.output, "normalized/_SUCCESS").unlink()
    assert resumed_job.normalize(spark).operations.first().cd == "changed"


def test_resume_after_early_failure_does_not_reuse_stale_table(spark, job, tmp_path):
    job.normalize(spark)
    (tmp_path / f"register_{DATE}.xml").write_text(
        SOURCE_XML.replace('Cd="1"', 'Cd="changed"')
    )
    with pytest.raises(FileNotFoundError, match="required lookup"):
        replace(job, lookups=replace(job.lookups, required=["runoff"])).run(spark)
    assert replace(job, resume=True).normalize(spark).operations.first().cd == "changed"


def test_source_without_xml_files_fails_before_overwriting_output(spark, job, tmp_path):
    with pytest.raises(FileNotFoundError, match="no XML file"):
        replace(job, source=f"{tmp_path}/accounts.txt").run(spark)
    assert not Path(job.output, "normalized").exists()


def test_rejected_document_leaves_previous_delivery_intact(spark, job, tmp_path):
    job.run(spark)
    previous_files = read_delivered_files(job)
    (tmp_path / f"register_{DATE}.xml").write_text(
        SOURCE_XML.replace('"old"', '"new"').replace("10,50", "11")
    )
    with pytest.raises(SchemaValidationError, match="invalid_attributes"):
        replace(job, xsd=load_bundled_xsd(), keep_work=False).run(spark)
    assert (
        read_delivered_files(job) == previous_files
        and spark.read.parquet(f"{job.output}/schema_breaches").count() > 1
    )

    dump_path = tmp_path / "reneg.csv"
    dump_path.write_text(dump_path.read_text().replace(",7,", ",7\x017,"))
    with pytest.raises(Exception, match="character that XML forbids"):
        replace(job, keep_work=False).run(spark)
    assert read_delivered_files(job) == previous_files


def test_rejects_truncated_source_and_warns_on_suspicious_inputs(
    spark, job, tmp_path, caplog
):
    (tmp_path / f"register_{DATE}.xml").write_text(
        SOURCE_XML.removesuffix("</Doc3040>\n")
    )
    (tmp_path / "accounts.txt").write_text(
        f"shifted {make_extract_line('off', flag='S')}\nshort\n"
    )
    with pytest.raises(TruncatedSourceError, match=f"register_{DATE}.xml"):
        job.run(spark)
    assert "delivery" not in names(job.output)

    with caplog.at_level(logging.INFO, "creditflow"):
        assert replace(job, allow_cut_off=True).normalize(spark).operations.count() == 4
    assert (
        "extract_lines=2, skipped_lines=1, runoff_accounts=0, blocked_accounts=0"
        in caplog.text
    )
    for warning in (
        "cut off",
        "TotalCli",
        "no run-off account",
        "no blocked account",
        "matches no operation",
    ):
        assert warning in caplog.text


def test_unretained_tables_from_previous_run_are_marked_outdated_and_logged(
    spark, job, caplog
):
    job.run(spark)
    with caplog.at_level(logging.INFO, "creditflow"):
        replace(job, keep_work=False, keep_audit=False, deliver=False, resume=True).run(
            spark
        )
    assert (
        all("_OUTDATED" in names(path) for path in job.tables.values())
        and ", ".join(job.tables) in caplog.text
    )
    assert job.inventory(spark) == {
        **dict.fromkeys(job.tables),
        "documents": 3,
        "audit_files": 1,
    }


def test_retention_runs_read_input_with_nulls_and_duplicates_once(spark, tmp_path):
    duplicate_block = '<Cli Cd="1"><Op Contrt="off"/><Op/></Cli>'
    blocks = [duplicate_block, duplicate_block, "<Cli/>", '<Cli Cd="broken"><Op></Cli>']
    tables = {
        "register_files": [
            {"file_id": 1, "file_name": f"{DATE}.xml", "prolog": "<Doc3040>"}
        ],
        "register_blocks": [
            {"block_id": n, "file_id": 1, "block_text": text}
            for n, text in enumerate(blocks)
        ],
        "account_lines": [
            {"line_text": text}
            for text in (None, "", *[make_extract_line("off", flag="S")] * 2)
        ],
        "runoff_list": [{"conta": None}],
    }
    with (
        patch("creditflow.queries.inputs.parse_files", wraps=parse_files) as parse_spy,
        patch(
            "creditflow.plans.lookup_tables.derive_lookups", wraps=derive_lookups
        ) as derive_spy,
    ):
        result_df = delivery_retention_run(spark, write_archive(tmp_path, tables))
    assert (parse_spy.call_count, derive_spy.call_count) == (1, 1)

    work_counts = {
        "normalized": 5,
        "data_set": 5,
        "runon": 3,
        "runoff": 2,
        "xml_ready_runon": 3,
        "xml_ready_runoff": 2,
    }
    audit_counts = {"audit": 0, "modality_sums": 3}
    all_counts = {**work_counts, **audit_counts, "documents": 5, "audit_files": 0}
    runs = enumerate(
        (
            all_counts,
            all_counts | dict.fromkeys(work_counts),
            all_counts | dict.fromkeys(audit_counts),
        ),
        start=1,
    )
    assert_same_rows(
        result_df,
        [
            (run_no, name, count is not None, count)
            for run_no, counts in runs
            for name, count in counts.items()
        ],
    )


def test_prepared_inputs_produce_lookups_and_quarantine_without_source_files(
    spark, job, tmp_path
):
    with scratch_scope(spark):
        prepared = job.prepare(spark)
        for name in (f"register_{DATE}.xml", "accounts.txt", "reneg.csv"):
            (tmp_path / name).unlink()
        job.deliver_documents(job.normalize(spark, prepared))
    assert sorted(read_delivered_files(job).values()) == [
        RUNON_DOCUMENT,
        RUNOFF_DOCUMENT,
    ]
    assert all(
        is_current(spark, f"{job.output}/lookups/{name}") for name in LOOKUP_TABLES
    )
    assert spark.read.parquet(f"{job.output}/quarantine").count() == 1


def test_control_totals_reuse_blocked_table_and_match_totals_from_files(
    spark, job, tmp_path
):
    edge_case_xml = '<Cli/>\n<Cli Cd="1"><Op Contrt="late" Mod="1904"/><Op Mod="1904"/></Cli>\n</Doc3040>'
    (tmp_path / f"register_{DATE}.xml").write_text(
        SOURCE_XML.replace("</Doc3040>", edge_case_xml)
    )
    with patch.object(
        LookupFiles, "read", autospec=True, side_effect=LookupFiles.read
    ) as read_spy:
        totals = run_with_control_totals(spark, job)
    assert [call.args[-1] for call in read_spy.call_args_list].count("accounts") == 1
    assert_same_rows(
        totals.select("modalidade", "source_ops", "removed_ops", "agrees"),
        [
            ("0101", 1, 0, True),
            ("0204", 2, 0, True),
            ("1904", 3, 2, True),
            (None, 1, 0, True),
        ],
    )
    totals_from_files = control_totals(
        job.parse_source(spark).operations, replace(job, resume=True), [DATE]
    )
    assert_same_rows(totals_from_files, totals.collect())


def make_extract_and_operations(
    spark, folder: Path, extract_accounts: list[str], op_accounts: list[str | None]
) -> tuple:
    lines = [{"line_text": make_extract_line(account)} for account in extract_accounts]
    operations = [{"contrt": account} for account in op_accounts]
    inputs = QueryInputs(
        spark, write_archive(folder, {"account_lines": lines, "credit_ops": operations})
    )
    return inputs.read("account_lines"), inputs.operations()


def test_extract_coverage_check_stops_at_first_match(spark, tmp_path):
    accounts = [str(number) for number in range(20_000)]
    extract, operations = make_extract_and_operations(
        spark, tmp_path, accounts, accounts
    )
    scanned_rows = count_scanned_rows(
        spark, lambda: check_extract_coverage(extract, operations, AccountPolicy())
    )
    assert len(accounts) <= scanned_rows < 2 * len(accounts)


@pytest.mark.parametrize(
    ("used", "warns"),
    [
        ([None, "", "other"] * 500 + ["known"], False),
        ([None, "", "other"] * 500, True),
        ([], True),
    ],
)
def test_extract_coverage_check_warns_only_when_no_operation_matches(
    spark, tmp_path, caplog, used, warns
):
    check_extract_coverage(
        *make_extract_and_operations(spark, tmp_path, ["", "known", "known"], used),
        AccountPolicy(),
    )
    assert ("matches no operation" in caplog.text) == warns


def test_header_dates_exclude_fully_filtered_dates_and_require_no_scan(
    spark, job, tmp_path
):
    all_blocked_xml = (
        '<Doc3040>\n<Cli Cd="1"><Op Contrt="late" Mod="1904"/></Cli>\n</Doc3040>\n'
    )
    (tmp_path / "register_20260430.xml").write_text(all_blocked_xml)
    with patch(
        "creditflow.plans.normalization.headers_by_date", wraps=headers_by_date
    ) as headers_spy:
        assert job.normalize(spark).dates() == [DATE]
    _, dates_df = headers_spy.call_args.args
    assert dates_df.inputFiles() == []


def test_partition_dates_match_table_scan_after_each_overwrite(spark, tmp_path):
    edge_cases = [
        None,
        "",
        DATE,
        DATE,
        "007",
        "2026/05",
        "a=b",
        "50%25",
        "a+b c",
        "\t",
        "..",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    for dates in (edge_cases, [DATE], []):
        df = spark.createDataFrame(
            [(value, 1) for value in dates], "dt_data string, n int"
        )
        scanned_dates = (
            write_table(df, f"{tmp_path}/table").select("dt_data").distinct()
        )
        assert_same_rows(
            list_partition_dates(spark, f"{tmp_path}/table"), scanned_dates.collect()
        )


@pytest.mark.parametrize("blocks", [0, 3])
def test_quarantine_counts_and_writes_in_a_single_pass(spark, tmp_path, caplog, blocks):
    rejected_df = spark.range(blocks).selectExpr("CAST(NULL AS string) AS block_text")
    assert (
        count_scanned_rows(
            spark, lambda: quarantine(rejected_df, f"{tmp_path}/quarantine")
        )
        == blocks
    )
    assert (f"{blocks} malformed client blocks" in caplog.text) == (blocks > 0)


def test_self_check_matches_reference_sql_on_delivered_files(
    spark, set_conf, data_dir, tmp_path
):
    set_conf({"spark.sql.files.maxPartitionBytes": 50_000})
    folder, _ = QueryInputs(spark, data_dir).deliver_documents(ROUTES)
    lines = []
    for route, date_folder in product(
        ROUTES, Path(urlparse(folder.path).path).iterdir()
    ):
        (file,) = date_folder.glob(f"register_{route.lower()}_*")
        document = {
            "doc_name": f"{route} {unquote(date_folder.name.removeprefix('dt_data='))}",
            "route": route,
        }
        ElementTree.parse(file)
        for text in file.read_bytes().decode().removesuffix("\n").split("\n"):
            lines.append({"line_id": len(lines), **document, "line_text": text})
    listed_accounts = (
        row.account
        for row in QueryInputs(spark, data_dir).runoff().filter("in_list").collect()
    )
    flagged_lines = [
        {"line_text": make_extract_line(account, flag="S")}
        for account in listed_accounts
        if account.isprintable()
    ]
    extract = read_table_rows(data_dir, "account_lines") + flagged_lines
    archive = write_archive(
        tmp_path, {"delivered_lines": lines, "account_lines": extract}
    )
    assert_same_rows(
        delivery_self_check(spark, data_dir),
        database(archive).sql(DELIVERY_VALIDATION_RUN).fetchall(),
    )


def test_rejects_duplicate_or_invalid_file_name_overrides():
    for overrides in (
        {"RUNON": "same.xml", "RUNOFF": "same.xml"},
        {"RUNON": "../up.xml"},
        {"OTHER": "x"},
    ):
        with pytest.raises(ValueError, match="file names"):
            DeliveryFolder("anywhere", overrides)


def test_cli_delivers_then_validates(spark, job, tmp_path):
    paths = ["--source", job.source, "--lookups", str(tmp_path), "--output", job.output]
    options = [
        "--as-of",
        "2026-06-15",
        "--renegotiation-mode",
        "info-element",
        "--no-keep-work",
    ]
    options += ["--control-totals", "--format", "reneg=csv", "accounts=text"]
    overrides = [
        "--institution-id",
        "12345678000190",
        "--contact-email",
        "x@bank.example",
        "--runon-name",
        "on.xml",
    ]
    assert main(["deliver", *paths, *options, *overrides]) == 0
    runon_xml = read_delivered_files(job)["on.xml"]
    assert (
        'CNPJ="12345678" TotalCli="1" NomeResp="A &amp; B" EmailResp="x@bank.example">'
        in runon_xml
    )
    assert (
        'IPOC="12345678d"' in runon_xml
        and '<Inf Cd="09516419029911000000000000007" Ident="0299"' in runon_xml
    )
    assert read_delivered_files(job)[f"register_runoff_{DATE}.xml"] == RUNOFF_DOCUMENT

    runon_glob = f"{job.folder.path}/*/on.xml"
    runoff_glob = f"{job.folder.path}/*/register_runoff_*.xml"
    validate_args = [
        "validate",
        "--accounts",
        f"{tmp_path}/accounts.txt",
        "--output",
        f"{tmp_path}/checked",
    ]
    assert main([*validate_args, "--runon", runon_glob, "--runoff", runoff_glob]) == 0
    assert main([*validate_args, "--runon", runoff_glob]) == 1
    examples = spark.read.parquet(f"{tmp_path}/checked/examples")
    assert_same_rows(
        examples.select("check_name", "line_no"), [("check_route_consistency", 4)]
    )
    with pytest.raises(SchemaValidationError, match="invalid_attributes"):
        main([*validate_args, "--runon", runon_glob, "--check-schema"])


def test_cli_reconciles_documents_when_one_is_truncated(spark, tmp_path):
    truncated_mid_value = RUNOFF_DOCUMENT.partition('00"/>')[0]
    for name, text in {
        "on": RUNON_DOCUMENT,
        "off": RUNOFF_DOCUMENT,
        "cut": truncated_mid_value,
    }.items():
        (tmp_path / name).write_text(text)

    def reconcile(new_runoff):
        document_args = [
            "--legacy",
            f"{tmp_path}/on",
            f"{tmp_path}/off",
            "--new",
            f"{tmp_path}/on",
            new_runoff,
        ]
        exit_code = main(
            ["reconcile", *document_args, "--date", DATE, "--output", f"{tmp_path}/out"]
        )
        reader = spark.read.schema(
            "contrt string, only_legacy long, only_new long, dt_data string"
        )
        return exit_code, collect_tuples(reader.parquet(f"{tmp_path}/out/differences"))

    assert reconcile(f"{tmp_path}/cut") == (1, [("off", 1, 1, DATE)])
    assert reconcile(f"{tmp_path}/off") == (0, [])


def test_cli_runs_query(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "xml_header_scan",
                "--archive",
                sample_dir,
                "--output",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert "dt_data" in spark.read.parquet(f"{tmp_path}/result").columns
