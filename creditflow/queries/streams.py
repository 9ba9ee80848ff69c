"""Queries that replay full archived tables through the streaming jobs, restarting each job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.operators.flatten import flatten_operations
from creditflow.queries.inputs import SETTINGS, QueryInputs
from creditflow.session import run_concurrently
from creditflow.storage import job_folder, materialize
from creditflow.streaming.alerts import alert_renegotiations
from creditflow.streaming.monitors import (
    TOTALS_INPUT_COLUMNS,
    monitor_loading,
    track_account_states,
    track_modality_totals,
)
from creditflow.streaming.replay import Replay, run_replay
from creditflow.streaming.staging import deduplicate_operations, ingest_blocks


def stream_block_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming client blocks into the staging table and return the staged operations."""
    inputs = QueryInputs(spark, data_dir)
    with job_folder(spark, "ingest") as job_dir:
        blocks = Replay(inputs.blocks(), "block_id")
        staged = run_replay(
            ingest_blocks(blocks.stream, inputs.read("register_files"), job_dir), blocks
        )
    return flatten_operations(staged).select(
        "block_id", "op_pos", "dt_data", "cd", "contrt", "modalidade", "balance"
    )


def stream_modality_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per date, route and modality, updated with each micro-batch of operations."""
    inputs = QueryInputs(spark, data_dir)
    with job_folder(spark, "totals") as job_dir:
        operations, blocked, runoff = run_concurrently(
            spark,
            lambda: Replay(
                inputs.read("credit_ops").select("op_id", *TOTALS_INPUT_COLUMNS),
                "op_id",
            ),
            lambda: materialize(inputs.blocked(), "blocked"),
            lambda: materialize(inputs.runoff(), "runoff"),
        )
        return run_replay(
            track_modality_totals(operations.stream, blocked, runoff, job_dir),
            operations,
        )


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent operations while retaining corrections."""
    with job_folder(spark, "unique") as job_dir:
        operations = Replay(QueryInputs(spark, data_dir).read("credit_ops"), "op_id")
        deduplicated = run_replay(
            deduplicate_operations(operations.stream, job_dir), operations
        )
    return deduplicated.select(
        "dt_data", "cd", "op_pos", "ipoc", "contrt", "modalidade", "vlrcontr"
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operations, missing IDs and missing stage allocations per load hour and business date."""
    input_cols = ("op_id", "loaded_at", "dt_data", "ipoc", "inf", "cont")
    with job_folder(spark, "hours") as job_dir:
        operations = Replay(
            QueryInputs(spark, data_dir).read("credit_ops").select(*input_cols), "op_id"
        )
        return run_replay(monitor_loading(operations.stream, job_dir), operations)


def stream_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's current run-off and blocked flags and whether each flag has ever been set."""
    with job_folder(spark, "accounts") as job_dir:
        lines = Replay(QueryInputs(spark, data_dir).read("account_lines"), "line_id")
        return run_replay(
            track_account_states(lines.stream, job_dir, SETTINGS.accounts), lines
        ).drop("line_id")


def stream_reneg_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per operation and active agreement version on its contract, regardless of arrival order."""
    read = QueryInputs(spark, data_dir).read
    with job_folder(spark, "alerts") as job_dir:
        operations, dump = run_concurrently(
            spark,
            lambda: Replay(
                read("credit_ops").select("op_id", "dt_data", "contrt"), "op_id"
            ),
            lambda: Replay(read("reneg_dump"), "num_oper", "hor_atulz"),
        )
        job = alert_renegotiations(
            operations.stream, dump.stream, job_dir, SETTINGS.renegotiation
        )
        return run_replay(job, operations, dump).select(
            "op_id", "updated", "new_contract", "dt_data", "contract"
        )
