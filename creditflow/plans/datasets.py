"""The seven partitioned datasets that downstream teams read."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from creditflow.functions.amounts import TOTAL_TYPE
from creditflow.functions.text import is_true
from creditflow.layout import AMOUNT_COLUMNS, FLAT_COLUMNS, RUNOFF, RUNON
from creditflow.operators.documents import build_audit_rows
from creditflow.operators.rules import transfer_runon_operations
from creditflow.operators.totals import modality_sums
from creditflow.session import run_concurrently, wide_row_settings
from creditflow.settings import Institution
from creditflow.sinks.tables import DATE_PARTITION_COLUMNS, write_table

WORK_DATASETS = ("data_set", "runon", "runoff", "xml_ready_runon", "xml_ready_runoff")
AUDIT_DATASETS = ("audit", "modality_sums")

_PARTITIONS = {"modality_sums": (*DATE_PARTITION_COLUMNS, "dataset")}
_DOCUMENT_COLUMNS = (
    "dt_data",
    "route",
    "source_id",
    "op_pos",
    *FLAT_COLUMNS,
    "vlrcontbr_amount",
)
_DATA_SET_COLUMNS = (
    "dt_data",
    "file_name",
    "cd",
    "tp",
    "cd_1",
    "cpf",
    "contrt",
    "account",
    "contract",
    "modalidade",
    "info_cd",
    "info_tp",
    "caracespecial",
    "route",
    "excluded",
    "renegotiated",
    "client_cd",
    "agreement_month",
    "new_contract",
    "amount",
    *AMOUNT_COLUMNS,
)


def build_branch_datasets(
    normalized: DataFrame, institution: Institution
) -> dict[str, DataFrame]:
    """Build all seven datasets, keyed by name. Route-specific datasets include every field their document needs."""
    runon = normalized.filter(col("route") == RUNON)
    runoff = normalized.filter(col("route") == RUNOFF)
    return {
        "data_set": normalized.selectExpr(*_DATA_SET_COLUMNS),
        "runon": runon,
        "runoff": runoff,
        "xml_ready_runon": transfer_runon_operations(runon, institution).selectExpr(
            *_DOCUMENT_COLUMNS
        ),
        "xml_ready_runoff": runoff.selectExpr(*_DOCUMENT_COLUMNS),
        "audit": build_audit_rows(normalized),
        "modality_sums": modality_sums(normalized),
    }


def write_dataset(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite one dataset under ``folder`` and read it back."""
    return write_table(
        rows, f"{folder}/{name}", _PARTITIONS.get(name, DATE_PARTITION_COLUMNS)
    )


def write_datasets(
    normalized: DataFrame,
    folder: str,
    institution: Institution,
    names: Collection[str] = (*WORK_DATASETS, *AUDIT_DATASETS),
) -> dict[str, DataFrame]:
    """Write datasets concurrently from a materialized normalized table and read them back."""
    datasets = build_branch_datasets(normalized, institution)
    write_tasks = (
        partial(write_dataset, datasets[name], folder, name) for name in names
    )
    with wide_row_settings(normalized.sparkSession):
        return dict(zip(names, run_concurrently(normalized.sparkSession, *write_tasks)))


def summarize_datasets(
    datasets: dict[str, DataFrame], institution: Institution
) -> DataFrame:
    """Compute row count and gross value per dataset and date, and count the institution's ids in XML-ready datasets."""

    def select_metrics(name: str, df: DataFrame) -> DataFrame:
        gross = {"audit": lit(None), "modality_sums": col("vlrcontbr")}.get(
            name, col("vlrcontbr_amount")
        )
        is_own_id = (
            is_true(col("ipoc").startswith(institution.id))
            if name.startswith("xml_ready")
            else lit(None)
        )
        return df.select(
            lit(name).alias("dataset"),
            "dt_data",
            gross.cast(TOTAL_TYPE).alias("gross"),
            is_own_id.cast("int").alias("own"),
        )

    return (
        reduce(
            DataFrame.union, (select_metrics(name, df) for name, df in datasets.items())
        )
        .groupBy("dataset", "dt_data")
        .agg(
            count("*").alias("row_count"),
            F.sum("gross").cast(TOTAL_TYPE).alias("vlrcontbr"),
            F.sum("own").alias("own_ids"),
        )
    )
