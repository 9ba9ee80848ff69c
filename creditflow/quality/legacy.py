"""Reconcile documents from the legacy and new systems for migration sign-off.

Operations may have moved between routes, so every comparison combines all documents from each producer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    min_by,
    sha2,
    struct,
    trim,
    when,
)

from creditflow.functions.amounts import sum_amounts, total
from creditflow.layout import RUNOFF
from creditflow.operators.ordering import get_top_n_per_group
from creditflow.quality import lines as L
from creditflow.storage import materialize

LEGACY = "legacy"
NEW = "new"
PRODUCERS = (LEGACY, NEW)


def reconcile_modalities(lines: DataFrame) -> DataFrame:
    """Compare both producers' operation counts, run-off counts and balances per date and modality."""
    line_fields = _filter_comparison_lines(
        lines, L.OPERATION_START, L.MATURITY_LINE
    ).withColumns(
        {
            "modalidade": L.attribute(L.OPERATION_START, "Mod"),
            "due": sum_amounts(L.extract_raw_bucket_values()),
        }
    )
    is_start = L.is_kind(L.OPERATION_START)
    operation_lines = (
        L.add_document_running_aggregates(
            line_fields,
            operation=L.last_matching_line(
                is_start, "producer", "route", "dt_data", "modalidade"
            ),
        )
        .filter(col("operation").isNotNull())
        .select("kind", "due", "operation.*")
    )
    metrics = {
        "ops": lambda is_producer: count_if(is_producer & is_start),
        "runoff": lambda is_producer: count_if(
            is_producer & is_start & (col("route") == RUNOFF)
        ),
        "balance": lambda is_producer: total(when(is_producer, col("due"))),
    }
    comparison = operation_lines.groupBy("dt_data", "modalidade").agg(
        *(
            metric(_is_producer(side)).alias(f"{side}_{name}")
            for name, metric in metrics.items()
            for side in PRODUCERS
        )
    )
    legacy, new = (
        struct(*(col(f"{side}_{name}").alias(name) for name in metrics))
        for side in PRODUCERS
    )
    return comparison.withColumn("agrees", legacy == new)


def find_differing_contracts(lines: DataFrame) -> DataFrame:
    """Return contracts whose lines differ between producers, ignoring line order.

    Identical lines are matched by comparing counts on both sides, which avoids join fan-out on duplicates.
    """
    keys = ["dt_data", "cd", "contrt", "modalidade"]
    content_lines = _filter_comparison_lines(
        lines, L.OPERATION_START, *L.CHILD_KINDS, L.STAGE_LINE
    )
    children = content_lines.filter(~L.is_kind(L.OPERATION_START)).select(
        "doc_name", "line_id", "line_text"
    )
    is_start = col("producer").isNotNull()
    combined = _extract_operation_keys(lines).unionByName(
        children, allowMissingColumns=True
    )
    operation_lines = (
        L.add_document_running_aggregates(
            combined.withColumn("starts", is_start),
            operation=L.last_matching_line(is_start, "producer", *keys),
        )
        .filter(col("operation").isNotNull())
        .select("starts", trim("line_text").alias("text"), "operation.*")
    )
    line_counts = operation_lines.groupBy(*keys, "starts", "text").agg(
        *(count_if(_is_producer(side)).alias(side) for side in PRODUCERS)
    )
    matched_count = least(*PRODUCERS)
    return (
        line_counts.groupBy(*keys)
        .agg(
            *(
                F.sum(when(col("starts"), col(side)).otherwise(0)).alias(f"{side}_ops")
                for side in PRODUCERS
            ),
            *(
                F.sum(col(side) - matched_count).alias(f"only_{side}")
                for side in PRODUCERS
            ),
        )
        .filter((col(f"only_{LEGACY}") > 0) | (col(f"only_{NEW}") > 0))
    )


def sample_contracts(lines: DataFrame, per_modality: int = 20) -> DataFrame:
    """Return a deterministic sample of contracts delivered by both producers, with each producer's first line.

    Contracts are sampled by the hash of their number, so duplicate operations do not bias the sample.
    """
    operations = _filter_comparison_lines(lines, L.OPERATION_START).withColumns(
        _build_contract_columns()
    )
    group_keys = ["dt_data", "modalidade"]
    first_lines = {
        f"{side}_line": min_by(
            trim("line_text"), when(_is_producer(side), col("line_id"))
        )
        for side in PRODUCERS
    }
    contracts = operations.groupBy(*group_keys, "contrt").agg(
        *(line.alias(name) for name, line in first_lines.items())
    )
    candidates = materialize(contracts.dropna(), "candidates")
    group_sizes = candidates.groupBy(*group_keys).agg(count("*").alias("candidates"))
    sampled = get_top_n_per_group(
        candidates, group_keys, [sha2("contrt", 256)], per_modality, "place"
    )
    return sampled.join(group_sizes, group_keys).select(
        *group_keys, "contrt", "candidates", *first_lines
    )


def _filter_comparison_lines(lines: DataFrame, *kinds: str) -> DataFrame:
    return L.filter_by_kind(lines.filter(col("producer").isin(*PRODUCERS)), *kinds)


def _is_producer(producer: str) -> Column:
    return col("producer") == producer


def _build_contract_columns() -> dict[str, Column]:
    return {
        "contrt": trim(L.attribute(L.OPERATION_START, "Contrt")),
        "modalidade": L.attribute(L.OPERATION_START, "Mod"),
    }


def _extract_operation_keys(lines: DataFrame) -> DataFrame:
    """Return each operation's start line with its contract, modality and client id."""
    start_lines = _filter_comparison_lines(lines, L.CLIENT_START, L.OPERATION_START)
    client = L.last_matching_line(
        L.is_kind(L.CLIENT_START), L.attribute(L.CLIENT_START, "Cd").alias("cd")
    )
    operations = L.add_document_running_aggregates(start_lines, client=client).filter(
        L.is_kind(L.OPERATION_START)
    )
    keyed_operations = operations.withColumns(_build_contract_columns()).select(
        "doc_name",
        "line_id",
        "line_text",
        "producer",
        "dt_data",
        "client.cd",
        "contrt",
        "modalidade",
    )
    return materialize(keyed_operations, "operations")
