"""Exact reports on volumes, month-over-month changes, clients and ID chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.analytics import chains, clients, trends
from creditflow.queries.inputs import QueryInputs


def modality_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume per route and modality with the previous month as a sanity check."""
    inputs = QueryInputs(spark, data_dir)
    return trends.compute_modality_changes(
        inputs.reported_operations(), inputs.business_dates()
    )


def operation_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations that entered or left the register between months, with or without a reported exit."""
    inputs = QueryInputs(spark, data_dir)
    return trends.compute_turnover(inputs.operations(), inputs.business_dates())


def stage_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate operation counts and gross value by month-over-month accounting stage transition."""
    inputs = QueryInputs(spark, data_dir)
    return trends.compute_stage_migrations(inputs.operations(), inputs.business_dates())


def largest_client_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 clients by balance for each date."""
    return clients.rank_top_clients(QueryInputs(spark, data_dir).operations())


def split_client_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients below the reporting threshold in a document, flagging cases caused only by the route split."""
    return clients.find_clients_under_threshold(
        QueryInputs(spark, data_dir).reported_operations()
    )


def id_substitution_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each client ID replacement chain to its final ID, flagging cycles."""
    return chains.resolve_client_ids(
        QueryInputs(spark, data_dir).read("id_substitutions")
    )


def reneg_chain_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renegotiation chain to its current contract, flagging cycles."""
    return chains.resolve_final_contracts(
        QueryInputs(spark, data_dir).read("reneg_dump")
    )


def connected_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of clients linked by guarantees and economic groups."""
    return chains.find_connected_clients(
        QueryInputs(spark, data_dir).read("credit_ops")
    )
