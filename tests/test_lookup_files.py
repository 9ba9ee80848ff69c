from __future__ import annotations

import csv
import json
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditflow.operators.lookups import build_lookup_entries
from creditflow.plans.lookup_tables import build_lookup_tables
from creditflow.queries.inputs import LOOKUP_SOURCES, SETTINGS
from creditflow.queries.lookups import lookup_file_read, sent_lookups_build
from creditflow.queries.lookups_sql import LOOKUP_TABLES_BUILD
from creditflow.sources.lookup_files import (
    COLUMN_NAMES,
    KEY_VALUE_LOOKUPS,
    LookupFiles,
    UnreadableLookupError,
)
from tests.plain_xml import database
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    make_extract_line,
    read_table_rows,
    write_archive,
)


def parse_reference_entries(data_dir):
    def parse_json_line(text):
        try:
            return json.loads(text, parse_int=str, parse_float=str)
        except ValueError:
            return {}

    lines_by_file = defaultdict(list)
    for line in sorted(
        read_table_rows(data_dir, "lookup_lines"), key=lambda line: line["line_id"]
    ):
        if line["line_text"].strip(" ") and line["lookup_name"] in KEY_VALUE_LOOKUPS:
            lines_by_file[line["lookup_name"], line["file_name"]].append(
                line["line_text"]
            )
    entries = set()
    for (lookup, file_name), lines in lines_by_file.items():
        if file_name.lower().endswith((".json", ".jsonl")):
            records = map(parse_json_line, lines)
        else:
            records = (
                {name: value or None for name, value in row.items()}
                for row in csv.DictReader(lines)
            )
        for record in records:
            candidates = (
                [record.get(alias) for alias in aliases]
                for aliases in COLUMN_NAMES[lookup].values()
            )
            entries.add(
                (
                    lookup,
                    *(
                        next((v for v in values if v is not None), None)
                        for values in candidates
                    ),
                )
            )
    return entries


def test_archived_lookup_lines_match_stdlib_parsers(spark, data_dir):
    assert_same_rows(
        lookup_file_read(spark, data_dir), parse_reference_entries(data_dir)
    )


def test_lookups_from_restored_files_match_reference_sql(spark, data_dir, tmp_path):
    tables = defaultdict(list, account_lines=read_table_rows(data_dir, "account_lines"))
    for lookup, *values in parse_reference_entries(data_dir):
        tables[LOOKUP_SOURCES[lookup]].append(dict(zip(COLUMN_NAMES[lookup], values)))
    expected = (
        database(write_archive(tmp_path, tables)).sql(LOOKUP_TABLES_BUILD).fetchall()
    )
    assert_same_rows(sent_lookups_build(spark, data_dir), expected)


def test_builds_lookups_from_text_csv_json_and_parquet_files(spark, tmp_path):
    (tmp_path / "accounts.txt").write_text(
        f"{make_extract_line('1', flag='s')}\r\n{make_extract_line('2', 'Ab')}\r\n"
    )
    (tmp_path / "reneg.csv").write_text(
        "NUM_OPER,num_contr,IND_RENEG,NUM_ORGNZ,DAT_ATULZ\nK1,7,2,212,01-JUN-26\n"
    )
    (tmp_path / "runoff").mkdir()
    (tmp_path / "runoff/a.csv").write_text('obs,conta\n"x, y",3\n')
    (tmp_path / "runoff/b.csv").write_text("\nFLAG,NUM_CTA_CATAO\n1,4\n0,5\n")
    (tmp_path / "runoff/c.jsonl").write_text('{"conta": "6", "CONTA": 7}\n{"broken\n')
    pq.write_table(
        pa.table({"cpf_origem": [8], "cpf_destino": ["09"]}),
        tmp_path / "substitution.parquet",
    )

    lookups = build_lookup_tables(
        spark, LookupFiles.in_folder(spark, str(tmp_path)), f"{tmp_path}/out", SETTINGS
    )
    assert_same_rows(
        build_lookup_entries(lookups),
        [
            ("runoff", "1", "1"),
            *(("runoff", account.zfill(19), "1") for account in "347"),
            ("blocked", "2", "1904"),
            ("reneg", "K1", "7".zfill(15)),
            ("substitution", "8", "09"),
        ],
    )


@pytest.mark.parametrize("formats", [{}, {"blocked": "parquet", "runoff": "json"}])
def test_reads_partitioned_parquet_and_json_without_file_extensions(
    spark, tmp_path, formats
):
    for modality in ("0204", "1904"):
        (tmp_path / f"blocked/MOD={modality}").mkdir(parents=True)
        pq.write_table(
            pa.table({"CONTA": [" 007"]}), tmp_path / f"blocked/MOD={modality}/data"
        )
    (tmp_path / "runoff/june").mkdir(parents=True)
    (tmp_path / "runoff/june/000000").write_text(
        '{"conta": "", "flag": null}\n{"conta": "1\\t", "flag": 1}\n'
    )
    files = LookupFiles(
        {name: f"{tmp_path}/{name}" for name in ("blocked", "runoff")},
        ["blocked"],
        formats,
    )
    assert_same_rows(files.read(spark, "blocked"), [(" 007", "0204"), (" 007", "1904")])
    assert_same_rows(
        files.entries(spark, "runoff"), [("runoff", "", None), ("runoff", "1\t", "1")]
    )


def test_lookup_without_key_column_raises(spark, tmp_path):
    (tmp_path / "runoff.csv").write_text("conta;flag\n1;1\n")
    (tmp_path / "exclusion.csv").write_text("cpf\n1\n")
    pq.write_table(pa.table({"account": ["1"]}), tmp_path / "blocked.parquet")
    files = LookupFiles(
        LookupFiles.in_folder(spark, str(tmp_path)).paths, formats={"exclusion": "json"}
    )
    for name in files.paths:
        with pytest.raises(
            UnreadableLookupError, match=f"lookup {name} has rows but no key column"
        ):
            files.read(spark, name)


def test_warns_when_one_of_several_files_lacks_key_column(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text("conta\n1\n")
    (tmp_path / "b.csv").write_text("conta;flag\n2;1\n")
    assert_same_rows(
        LookupFiles({"runoff": str(tmp_path)}).read(spark, "runoff"),
        [("1", None), (None, None)],
    )
    assert "b.csv; check its format and separator" in caplog.text


def test_csv_header_applies_to_all_input_splits(spark, set_conf, tmp_path):
    set_conf(LARGE_DATA_CONF)
    rows = [(f"{i:011d}", f"contract {i}") for i in range(3000)]
    (tmp_path / "exclusion.csv").write_text(
        "Contrt,cpf\n" + "".join(f"{contract},{cpf}\n" for cpf, contract in rows)
    )
    assert_same_rows(
        LookupFiles.in_folder(spark, str(tmp_path)).read(spark, "exclusion"), rows
    )


def test_missing_lookups_are_empty_and_log_warning(spark, tmp_path, caplog):
    lookups = build_lookup_tables(
        spark, LookupFiles({"runoff": f"{tmp_path}/none"}), str(tmp_path), SETTINGS
    )
    assert build_lookup_entries(lookups).isEmpty()
    assert all(
        caplog.text.count(f"lookup {name} is absent") == 1 for name in COLUMN_NAMES
    )
    assert "no renegotiation is active" in caplog.text


def test_missing_required_lookup_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="reneg"):
        LookupFiles.in_folder(spark, str(tmp_path), required=["reneg"]).read(
            spark, "reneg"
        )


def test_rejects_unknown_and_ambiguous_lookups(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown lookups"):
        LookupFiles({"run_off": "anywhere"})
    (tmp_path / "runoff.csv").touch()
    (tmp_path / "runoff.json").touch()
    with pytest.raises(ValueError, match="two candidates"):
        LookupFiles.in_folder(spark, str(tmp_path))
