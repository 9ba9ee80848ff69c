"""Incremental loads into history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditflow.plans.history import (
    merge_client_history,
    reload_dates,
    upsert_current_operations,
)
from creditflow.queries.inputs import QueryInputs
from creditflow.session import run_concurrently
from creditflow.sinks.tables import write_table
from creditflow.sources.archive import STAGED_OPERATION
from creditflow.sources.register import stage_blocks, with_file_metadata
from creditflow.storage import materialize, new_scratch_folder

HISTORY_COLUMNS = ("dt_data", *STAGED_OPERATION.names)


def business_date_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files into a history table of staged operations, overwriting only the dates they contain."""
    inputs = QueryInputs(spark, data_dir)
    history_dir = new_scratch_folder(spark, "history")
    operations = stage_blocks(inputs.blocks()).filter(col("op_pos").isNotNull())
    incoming, _ = run_concurrently(
        spark,
        lambda: materialize(
            with_file_metadata(operations, inputs.headers()).select(*HISTORY_COLUMNS),
            "load",
        ),
        lambda: write_table(
            inputs.read("credit_ops").select(*HISTORY_COLUMNS), history_dir
        ),
    )
    return reload_dates(incoming, history_dir)


def current_operations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each operation month by month, handling late-arriving and corrected rows."""
    current = upsert_current_operations(
        QueryInputs(spark, data_dir).operations(), new_scratch_folder(spark, "current")
    )
    return current.select(
        "ipoc", "op_id", "dt_data", "cd", "modalidade", "balance", "first_dt_data"
    )


def client_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each client's size, rating and economic group, merging one date at a time."""
    return merge_client_history(
        QueryInputs(spark, data_dir).read("credit_ops"),
        new_scratch_folder(spark, "clients"),
    )
