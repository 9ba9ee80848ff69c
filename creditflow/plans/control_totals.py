"""Control totals that reconcile source operations with removed and delivered operations and the report."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, lit, when

from creditflow.functions.amounts import TOTAL_TYPE, sum_amounts, coalesce_zero
from creditflow.functions.text import trim_to_null
from creditflow.layout import (
    ACCOUNTING,
    ALL_ROUTES,
    BUCKET_COLUMNS,
    MATURITY,
    OPERATION,
)
from creditflow.operators.accounts import normalize_account_key, decode_accounts
from creditflow.operators.lookups import build_blocked_pairs
from creditflow.operators.matching import flag_blocked
from creditflow.plans.delivery import DeliveryJob
from creditflow.quality.delivered_files import parse_operations, read_reports
from creditflow.sinks.tables import is_current, write_table
from creditflow.storage import scratch_scope

_METRIC_TYPES = {
    **dict.fromkeys(("source_ops", "removed_ops", "delivered_ops"), "bigint"),
    **dict.fromkeys(
        ("source_balance", "removed_balance", "delivered_balance", "report_balance"),
        TOTAL_TYPE,
    ),
    **dict.fromkeys(("delivered_gross", "report_gross"), TOTAL_TYPE),
}
_AMOUNTS_ONLY_LAYOUT = replace(
    OPERATION,
    attributes=("Mod", "VlrContBr"),
    children=(MATURITY, replace(ACCOUNTING, attributes=("VlrContBr",), children=())),
)


def run_with_control_totals(spark: SparkSession, job: DeliveryJob) -> DataFrame:
    """Run ``job``, then write ``control_totals`` under its output folder and return the table."""
    if not job.deliver:
        raise ValueError(
            "control totals are read from the delivered files, so the job must deliver"
        )
    with scratch_scope(spark):
        source = job.parse_source(spark)
        dates = replace(job, source=lambda: source).run(spark)
        return write_table(
            control_totals(source.operations, job, dates),
            f"{job.output}/control_totals",
        )


def control_totals(source: DataFrame, job: DeliveryJob, dates: list[str]) -> DataFrame:
    """Reconcile the flattened ``source`` operations with the delivered files, per date and trimmed modality.

    ``agrees`` is true if source equals removed plus delivered, in count and balance, and the report balance equals the
    delivered balance. Gross values are informational only, because documents omit the operation-level gross value.
    """
    spark = source.sparkSession
    policy = job.settings.accounts
    blocked_pairs = _load_blocked_pairs(spark, job)
    metric_dfs = (
        _select_metrics(
            flag_blocked(
                source.withColumn(
                    "account", normalize_account_key(col("account"), policy)
                ),
                blocked_pairs,
            ),
            source_ops=lit(1),
            source_balance=col("balance"),
            removed_ops=col("blocked"),
            removed_balance=when(col("blocked"), col("balance")),
        ),
        _select_metrics(
            parse_operations(spark, job.folder, dates, _AMOUNTS_ONLY_LAYOUT).select(
                "dt_data", "op.*"
            ),
            delivered_ops=lit(1),
            delivered_balance=sum_amounts(array("venc.*")),
            delivered_gross=sum_amounts(array("vlrcontbr", "cont.vlrcontbr")),
        ),
        _select_metrics(
            read_reports(spark, job.folder, dates).filter(col("dataset") == ALL_ROUTES),
            report_balance=aggregate(
                array(*BUCKET_COLUMNS),
                lit(0).cast(TOTAL_TYPE),
                lambda acc, x: (acc + x).cast(TOTAL_TYPE),
            ),
            report_gross=col("vlrcontbr"),
        ),
    )
    totals = (
        coalesce_zero(F.sum(name), sql_type).alias(name)
        for name, sql_type in _METRIC_TYPES.items()
    )
    agrees = (
        (col("source_ops") == col("removed_ops") + col("delivered_ops"))
        & (col("source_balance") == col("removed_balance") + col("delivered_balance"))
        & (col("report_balance") == col("delivered_balance"))
    )
    return (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("dt_data", "modalidade")
        .agg(*totals)
        .withColumn("agrees", agrees)
    )


def _load_blocked_pairs(spark: SparkSession, job: DeliveryJob) -> DataFrame:
    """Read the blocked pairs written by the run, or rebuild them from the lookup files if it may have written none."""
    path = job.lookup_tables["blocked"]
    policy = job.settings.accounts
    if job.keep_work and not job.resume and is_current(spark, path):
        # Use a sort-merge join: the table grows with the register, so avoid a broadcast however well it compresses.
        return (
            spark.read.schema("account string, modalidade string")
            .parquet(path)
            .hint("merge")
        )
    accounts = decode_accounts(job.lookups.read(spark, "accounts"), policy)
    return build_blocked_pairs(accounts, job.lookups.read(spark, "blocked"), policy)


def _select_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    columns = (
        metrics.get(name, lit(None)).cast(sql_type).alias(name)
        for name, sql_type in _METRIC_TYPES.items()
    )
    return df.select(
        "dt_data", trim_to_null("modalidade").alias("modalidade"), *columns
    )
