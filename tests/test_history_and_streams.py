"""Merges and streams must produce the same result regardless of batching, arrival order, replays or interruptions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from creditflow.plans.history import merge_client_history, upsert_current_operations
from creditflow.queries import streams, streams_sql
from creditflow.sources.archive import SCHEMAS
from creditflow.streaming.jobs import StreamJob
from creditflow.streaming.monitors import monitor_loading
from creditflow.streaming.replay import Replay, run_replay
from creditflow.streaming.staging import ingest_blocks
from tests.plain_xml import database
from tests.support import (
    assert_same_rows,
    make_flat_operations,
    make_archive_df,
    make_staged_rows,
    collect_tuples,
)


def test_upsert_does_not_overwrite_newer_state_with_late_arriving_row(spark, tmp_path):
    newer_df = make_flat_operations(
        spark, {"ipoc": "a", "dt_data": "20260228", "cd": "newer"}
    )
    late_df = make_flat_operations(
        spark,
        {"ipoc": " a ", "cd": "late", "loaded_at": datetime(2026, 6, 1)},
        {"ipoc": " "},
    )
    for batch_df in (newer_df, late_df, late_df):
        current_df = upsert_current_operations(batch_df, str(tmp_path))
    assert collect_tuples(current_df, "ipoc", "cd", "first_dt_data") == [
        ("a", "newer", "20260131")
    ]


def test_client_history_reprocesses_latest_date_and_rejects_older_dates(
    spark, tmp_path
):
    def merge(date, rating):
        df = make_archive_df(
            spark,
            "credit_ops",
            make_staged_rows({"cd": "a", "dt_data": date, "classcli": rating}),
        )
        return sorted(
            collect_tuples(
                merge_client_history(df, str(tmp_path)),
                "valid_from",
                "valid_to",
                "classcli",
            )
        )

    merge("1", None)
    assert merge("2", None) == [("1", None, None)]
    assert merge("3", "") == merge("3", "") == [("1", "3", None), ("3", None, "")]
    with pytest.raises(ValueError, match="already goes beyond"):
        merge("2", "B")
    assert merge("3", None) == [("1", None, None)]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_block_ingest, streams_sql.STREAM_BLOCK_INGEST_FROM_PARSED),
        (streams.stream_modality_totals, streams_sql.STREAM_MODALITY_TOTALS),
        (streams.stream_resend_dedup, streams_sql.STREAM_RESEND_DEDUP),
        (streams.stream_load_monitor, streams_sql.STREAM_LOAD_MONITOR),
        (streams.stream_account_state, streams_sql.STREAM_ACCOUNT_STATE),
        (streams.stream_reneg_alerts, streams_sql.STREAM_RENEG_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_crash_between_batch_write_and_checkpoint_commit_creates_no_duplicates(
    spark, hostile_dir, monkeypatch, query, sql
):
    original_catch_up, errors = StreamJob.catch_up, []

    def crash_once_then_catch_up(job):
        def store_and_crash(batch_df, batch_id):
            job.store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("simulated crash")

        try:
            original_catch_up(replace(job, store=store_and_crash))
        except StreamingQueryException as exc:
            errors.append(str(exc))
            original_catch_up(job)

    monkeypatch.setattr(StreamJob, "catch_up", crash_once_then_catch_up)
    assert_same_rows(
        query(spark, hostile_dir), database(hostile_dir).sql(sql).fetchall()
    )
    assert len(errors) == 1 and "simulated crash" in errors[0]


def test_running_job_updates_result_as_files_arrive(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = monitor_loading(
        spark.readStream.schema(SCHEMAS["credit_ops"]).parquet(str(input_dir)),
        f"{tmp_path}/job",
    )
    streaming_query = job.start("100 milliseconds")
    try:
        for row_count in (1, 2):
            make_archive_df(spark, "credit_ops", make_staged_rows({})).write.mode(
                "append"
            ).parquet(str(input_dir))
            streaming_query.processAllAvailable()
            assert collect_tuples(
                job.read(), "load_hour", "operations", "blank_ids"
            ) == [(0, row_count, row_count)]
    finally:
        streaming_query.stop()


def test_ingest_quarantines_malformed_blocks(spark, tmp_path):
    # The second block is intentionally truncated.
    block_texts = ["<Cli><Op/></Cli>", "<Cli><Op", "<Cli/>"]
    rows = [
        {"block_id": block_id, "file_id": 1, "block_text": text}
        for block_id, text in enumerate(block_texts)
    ]
    blocks = Replay(make_archive_df(spark, "register_blocks", rows), "block_id")
    job = ingest_blocks(
        blocks.stream, make_archive_df(spark, "register_files", []), str(tmp_path)
    )
    assert collect_tuples(run_replay(job, blocks), "block_id", "op_pos", "dt_data") == [
        (0, 0, "UNKNOWN")
    ]
    assert collect_tuples(job.read_rejected(), "block_text") == [("<Cli><Op",)]
