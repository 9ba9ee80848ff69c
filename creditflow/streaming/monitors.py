"""Streaming metrics and state tables, updated incrementally as rows are loaded.

Rows can arrive weeks out of order and none may be dropped, so these jobs use no watermark. The aggregations
do not need one: their state grows with the number of dates, hours and modalities, not with the row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, exists, hour, lit

from creditflow.functions.amounts import TOTAL_TYPE, amount, total
from creditflow.functions.codes import is_complete_allocation, is_exit
from creditflow.functions.text import is_blank, is_true
from creditflow.operators.accounts import decode_accounts
from creditflow.operators.flatten import flatten_operations
from creditflow.operators.matching import assign_route, drop_blocked
from creditflow.operators.ordering import get_last_per_group
from creditflow.settings import AccountPolicy
from creditflow.sinks.batches import BatchTable
from creditflow.streaming.jobs import StreamJob

TOTALS_INPUT_COLUMNS = (
    "dt_data",
    "contrt",
    "modalidade",
    "vlrcontr",
    "vlrcontbr",
    "venc",
    "gar",
    "inf",
    "cont",
)


def track_modality_totals(
    operations: DataFrame, blocked: DataFrame, runoff: DataFrame, folder: str
) -> StreamJob:
    """Count and sum a stream of staged operations by date, route and modality, using the static lookups.

    The joins run as batch queries in each micro-batch so that adaptive query execution can handle skewed account
    keys. Spark disables it for stateful streams, so the persisted totals serve as the state instead.
    """
    group_keys = ["dt_data", "route", "modalidade"]
    sum_columns = ("vlrcontr", "vlrcontbr", "balance")

    def compute_metrics(staged: DataFrame) -> DataFrame:
        routed = assign_route(drop_blocked(flatten_operations(staged), blocked), runoff)
        amounts = (amount(col("vlrcontr")), amount(col("vlrcontbr")), col("balance"))
        typed_amounts = (
            value.cast(TOTAL_TYPE).alias(name)
            for name, value in zip(sum_columns, amounts)
        )
        return routed.select(
            *group_keys, lit(1).cast("long").alias("operations"), *typed_amounts
        )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("operations").alias("operations"),
            *(total(name).alias(name) for name in sum_columns),
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(compute_metrics(batch), batch_id)

    table = BatchTable(
        operations.sparkSession,
        f"{folder}/table",
        compute_metrics(operations).schema,
        resolve=aggregate_totals,
    )
    return StreamJob(
        operations.select(*TOTALS_INPUT_COLUMNS), write_batch, table.read, folder
    )


def monitor_loading(operations: DataFrame, folder: str) -> StreamJob:
    """Count streamed staged operations and their data quality issues by load hour and business date."""
    has_allocation = exists(
        "cont.estagio",
        lambda stage: is_complete_allocation(stage.motivo, stage.dtalocacao),
    )
    is_missing_stage = (
        ~is_blank("cont.estinstfin")
        & ~is_true(has_allocation)
        & ~is_true(exists("inf.tp", is_exit))
    )
    group_keys = {
        "load_day": col("loaded_at").cast("date"),
        "load_hour": hour("loaded_at"),
        "dt_data": col("dt_data"),
    }
    counts = operations.groupBy(
        *(key.alias(name) for name, key in group_keys.items())
    ).agg(
        count("*").alias("operations"),
        count_if(is_blank("ipoc")).alias("blank_ids"),
        count_if(is_missing_stage).alias("missing_stages"),
    )

    def get_latest_counts(updates: DataFrame) -> DataFrame:
        # Hourly counts increase monotonically, so the highest count is the latest.
        return get_last_per_group(updates, list(group_keys), ["operations"])

    return _build_merge_job(counts, get_latest_counts, folder, output_mode="update")


def track_account_states(
    lines: DataFrame, folder: str, policy: AccountPolicy = AccountPolicy()
) -> StreamJob:
    """Track each account's latest streamed extract record and whether it was ever flagged as runoff or blocked.

    One row per account is too much state for executor memory, so the persisted table serves as the state.
    """
    records = decode_accounts(lines, policy).select(
        "account",
        "file_name",
        "line_id",
        "days_late",
        "runoff",
        "blocked",
        col("runoff").alias("ever_runoff"),
        col("blocked").alias("ever_blocked"),
        lit(1).cast("long").alias("records"),
    )

    def merge_account_states(states: DataFrame) -> DataFrame:
        return get_last_per_group(
            states,
            ["account"],
            ["file_name", "line_id"],
            ever_runoff=bool_or("ever_runoff"),
            ever_blocked=bool_or("ever_blocked"),
            records=F.sum("records"),
        )

    return _build_merge_job(records, merge_account_states, folder)


def _build_merge_job(
    df: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    folder: str,
    output_mode: str = "append",
) -> StreamJob:
    table = BatchTable(df.sparkSession, f"{folder}/table", df.schema, resolve=resolve)
    return StreamJob(df, table.append, table.read, folder, output_mode)
