"""The job that reconciles the legacy system's documents with the new ones for migration sign-off."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from creditflow.plans.validation import read_document_lines
from creditflow.quality.legacy import (
    LEGACY,
    NEW,
    find_differing_contracts,
    reconcile_modalities,
    sample_contracts,
)
from creditflow.session import run_concurrently
from creditflow.sinks.tables import write_table
from creditflow.sources.text import Paths
from creditflow.storage import scratch_scope


def read_legacy_and_new_deliveries(
    spark: SparkSession,
    legacy: Mapping[str, Paths],
    new: Mapping[str, Paths],
    business_date: str,
) -> DataFrame:
    """Read both producers' document lines for one business date, from paths keyed by route."""

    def read_lines(producer: str, paths_by_route: Mapping[str, Paths]) -> DataFrame:
        label_columns = {
            "producer": lit(producer),
            "doc_name": concat(lit(f"{producer} "), "doc_name"),
        }
        return read_document_lines(spark, paths_by_route).withColumns(label_columns)

    return (
        read_lines(LEGACY, legacy)
        .union(read_lines(NEW, new))
        .withColumn("dt_data", lit(business_date))
    )


def sign_off(lines: DataFrame, folder: str) -> DataFrame:
    """Write and return the per-modality reconciliation used as sign-off evidence."""
    return write_table(reconcile_modalities(lines), f"{folder}/modalities")


def write_reconciliation_details(lines: DataFrame, folder: str) -> None:
    """Write the differing contracts and a sample for manual review, to help investigate mismatches."""
    spark = lines.sparkSession
    with scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: write_table(
                find_differing_contracts(lines), f"{folder}/differences"
            ),
            lambda: write_table(sample_contracts(lines), f"{folder}/sample"),
        )
