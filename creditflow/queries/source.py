"""Queries that parse and audit the source XML and quarantine malformed blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.plans.normalization import quarantine
from creditflow.quality.source_audits import (
    count_source_blocks,
    detect_schema_drift,
    explode_stages_and_losses,
)
from creditflow.queries.inputs import QueryInputs
from creditflow.sources.register import (
    flatten_blocks,
    get_rejected_blocks,
    scan_clients,
)
from creditflow.storage import new_scratch_folder


def xml_client_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source XML files in parallel splits and return one row per well-formed client block."""
    return scan_clients(spark, *QueryInputs(spark, data_dir).source_files())


def xml_operation_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw blocks to one row per operation, with its position; a client with no operations keeps one row."""
    flattened = flatten_blocks(QueryInputs(spark, data_dir).blocks())
    aliases = {
        "cont_estinstfin": "estinstfin",
        "stage_motivo": "motivo",
        "stage_dtalocacao": "dtalocacao",
    }
    return flattened.select(
        *(
            "block_id",
            "op_pos",
            "cd",
            "tp",
            "ipoc",
            "contrt",
            "modalidade",
            "vlrcontr",
            "vlrcontbr",
            "v110",
            "v330",
        ),
        *("info_cd", "info_ident", "info_tp", "gar_ident", *aliases),
    ).withColumnsRenamed(aliases)


def xml_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed blocks with their raw text, source file and error so that they can be repaired."""
    inputs = QueryInputs(spark, data_dir)
    rejected = get_rejected_blocks(inputs.read("register_files"), inputs.blocks())
    return quarantine(rejected, new_scratch_folder(spark, "quarantine"))


def xml_header_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root attributes and assigned business date of each source file."""
    return QueryInputs(spark, data_dir).headers()


def source_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's valid client block count with the count declared in its header."""
    inputs = QueryInputs(spark, data_dir)
    return count_source_blocks(inputs.headers(), inputs.blocks())


def layout_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: source elements and attributes that the fixed schema would silently drop."""
    return detect_schema_drift(QueryInputs(spark, data_dir).read("register_blocks"))


def stage_and_loss_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all stage allocations and losses; flattened operations retain only the first allocation."""
    return explode_stages_and_losses(QueryInputs(spark, data_dir).blocks())
