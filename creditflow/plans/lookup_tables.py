"""The job that builds the five lookup tables from raw lookup files."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditflow.operators.lookups import LOOKUP_TABLES, Lookups, derive_lookups
from creditflow.operators.renegotiations import compute_dump_statistics
from creditflow.session import run_concurrently
from creditflow.settings import RenegotiationPolicy, Settings
from creditflow.sinks.run_log import log_summary
from creditflow.sinks.tables import write_table
from creditflow.sources.lookup_files import LookupFiles

log = logging.getLogger(__name__)


def build_lookup_tables(
    spark: SparkSession, files: LookupFiles, folder: str, settings: Settings
) -> Lookups:
    """Clean and write the lookups, which also gives Spark size statistics for choosing broadcast joins."""
    raw_lookups = files.read_all(spark)
    _, stored_lookups = run_concurrently(
        spark,
        partial(report_dump, raw_lookups["reneg"], settings.renegotiation),
        partial(store_lookups, spark, derive_lookups(raw_lookups, settings), folder),
    )
    return stored_lookups


def store_lookups(spark: SparkSession, lookups: Lookups, folder: str) -> Lookups:
    """Overwrite the five lookup tables under ``folder`` and read them back."""
    tasks = (
        partial(write_table, getattr(lookups, name), f"{folder}/{name}", partitions=())
        for name in LOOKUP_TABLES
    )
    return replace(lookups, **dict(zip(LOOKUP_TABLES, run_concurrently(spark, *tasks))))


def report_dump(dump: DataFrame, policy: RenegotiationPolicy) -> DataFrame:
    """Log and return the renegotiation dump's statistics, with a warning if no agreement is active."""
    statistics = log_summary(
        log, "renegotiation dump", compute_dump_statistics(dump, policy)
    )
    if not statistics.first().active_contracts:
        log.warning(
            "no renegotiation is active as of %s; check the dump's columns and dates",
            policy.as_of,
        )
    return statistics
