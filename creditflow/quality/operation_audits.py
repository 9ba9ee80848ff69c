"""Audit staged operations for duplicates, conflicting client attributes and missing stage allocations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    last,
    struct,
    trim,
    when,
)

from creditflow.functions.codes import control_type, is_complete_allocation, is_exit
from creditflow.functions.text import is_blank, is_true, trim_to_null
from creditflow.layout import CLIENT
from creditflow.operators.joins import join_lookup
from creditflow.operators.monthly import LOAD_ORDER
from creditflow.operators.ordering import add_row_numbers

# Information types for which the retired deduplication rule kept only the first occurrence.
DROPPED_DUPLICATE_TYPES = ("0310", "0399")


def find_duplicate_contracts(flat_operations: DataFrame) -> DataFrame:
    """Return all operations with a duplicate date, contract and modality, numbered in ``op_id`` order."""
    group_keys = ["dt_data", "contrt", "modalidade"]
    is_droppable = is_true(col("info_tp").isin(*DROPPED_DUPLICATE_TYPES))
    rows = flat_operations.filter(~is_blank("contrt")).select(
        "op_id", *group_keys, is_droppable.alias("droppable")
    )
    return (
        add_row_numbers(rows, group_keys, ["op_id"])
        .filter(col("group_size") > 1)
        .select(
            "op_id",
            *group_keys,
            col("group_size").alias("copies"),
            col("row_no").alias("copy_no"),
            ((col("row_no") > 1) & col("droppable")).alias("old_rule_drops"),
        )
    )


def find_id_collisions(prepared_operations: DataFrame) -> DataFrame:
    """Return rewritten ids shared by operations with different ``source_ipoc`` values in the same document."""
    keys = ["dt_data", "route", "ipoc"]
    per_source_id = (
        prepared_operations.filter(~is_blank("ipoc"))
        .groupBy(*keys, "source_ipoc")
        .agg(
            count("*").alias("operations"),
            count_if("renegotiated").alias("renegotiated"),
        )
    )
    sums = (F.sum(name).alias(name) for name in ("operations", "renegotiated"))
    return (
        per_source_id.groupBy(*keys)
        .agg(count("*").alias("source_ids"), *sums)
        .filter(col("source_ids") > 1)
    )


def find_conflicting_clients(operations: DataFrame) -> DataFrame:
    """Return client ids that produce multiple blocks on one date, with the names of the conflicting attributes."""
    attributes = [name for name in CLIENT.columns if name != "cd"]
    rows = operations.filter(col("cd").isNotNull()).withColumn(
        "tpctrl", control_type("tpctrl")
    )
    variants = rows.groupBy("dt_data", "cd", *attributes).count()

    def name_if_differing(name: str) -> Column:
        # Wrap the column in a struct so that null is compared as a distinct value.
        return when(F.min(struct(name)) != F.max(struct(name)), name)

    return (
        variants.groupBy("dt_data", "cd")
        .agg(
            count("*").alias("variants"),
            F.sum("count").alias("operations"),
            concat_ws(",", *map(name_if_differing, attributes)).alias("differing"),
        )
        .filter(col("variants") > 1)
    )


def find_stage_backfills(flat_operations: DataFrame) -> DataFrame:
    """Return operations missing a stage allocation, with their latest complete one in that stage from an earlier date.

    Backfill sources are first aggregated to one row per operation, stage and date to bound the window size.
    """
    keys = ["ipoc", "stage", "dt_data"]
    is_complete = is_complete_allocation("stage_motivo", "stage_dtalocacao")
    rows = flat_operations.filter(~is_blank("cont_estinstfin")).select(
        "op_id",
        trim_to_null("ipoc").alias("ipoc"),
        trim("cont_estinstfin").alias("stage"),
        "dt_data",
        (~is_complete & ~is_exit(col("info_tp"))).alias("lacking"),
        when(
            is_complete, struct(*LOAD_ORDER, "stage_motivo", "stage_dtalocacao")
        ).alias("allocation"),
    )
    lookback_window = (
        Window.partitionBy("ipoc", "stage")
        .orderBy("dt_data")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    backfill_sources = (
        rows.filter(col("ipoc").isNotNull())
        .groupBy(*keys)
        .agg(
            F.max("allocation").alias("allocation"), bool_or("lacking").alias("needed")
        )
        .withColumn("donor", last("allocation", ignorenulls=True).over(lookback_window))
        .filter("needed")
        .select(*keys, "donor")
    )
    return join_lookup(rows.filter("lacking"), backfill_sources, keys).select(
        "op_id",
        "dt_data",
        col("donor.op_id").alias("donor_op_id"),
        col("donor.stage_motivo").alias("motivo"),
        col("donor.stage_dtalocacao").alias("dtalocacao"),
    )
