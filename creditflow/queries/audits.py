"""Audits of staged operations for data that would be miscounted, lost, changed or rejected on delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditflow.operators.matching import attach_agreements
from creditflow.operators.rules import rewrite_renegotiated, transfer_runon_operations
from creditflow.quality import operation_audits, value_audits
from creditflow.queries.inputs import SETTINGS, QueryInputs


def amount_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable amounts, which sums treat as zero, per date and value column."""
    return value_audits.count_unparseable_amounts(
        QueryInputs(spark, data_dir).operations()
    )


def flatten_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count child elements that are dropped or mixed when flattening to one of each kind per operation."""
    return value_audits.count_flattening_losses(
        QueryInputs(spark, data_dir).operations()
    )


def xml_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each operation's XML can be parsed back, and count the values changed by the round trip."""
    return value_audits.check_xml_roundtrip(
        QueryInputs(spark, data_dir).operations(evenly=True)
    )


def duplicate_operation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate contracts per date and flag the rows that the retired deduplication rule would drop."""
    return operation_audits.find_duplicate_contracts(
        QueryInputs(spark, data_dir).operations()
    )


def operation_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find output IDs shared by different operations, e.g. when one agreement covers several debts on a card."""
    inputs = QueryInputs(spark, data_dir)
    matched = attach_agreements(inputs.reported_operations(), inputs.agreements())
    rewritten = rewrite_renegotiated(
        matched.withColumn("source_ipoc", col("ipoc")), SETTINGS.renegotiation
    )
    return operation_audits.find_id_collisions(
        transfer_runon_operations(rewritten, SETTINGS.institution)
    )


def client_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client IDs that would be split across several blocks because of conflicting attributes."""
    return operation_audits.find_conflicting_clients(
        QueryInputs(spark, data_dir).read("credit_ops")
    )


def missing_stage_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List operations missing a stage allocation, with an earlier month's allocation as a backfill candidate."""
    return operation_audits.find_stage_backfills(
        QueryInputs(spark, data_dir).operations()
    )
