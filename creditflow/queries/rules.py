"""Queries that apply each business rule to the staged operations and report the rules' combined effect."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from creditflow.functions.amounts import amount, total
from creditflow.functions.text import account_key
from creditflow.layout import COLLATERAL, INFO
from creditflow.operators import matching, rules
from creditflow.operators.lookups import (
    build_client_exclusions,
    derive_lookups,
    build_id_replacements,
)
from creditflow.plans.normalization import apply_lookups_and_rules, report_matches
from creditflow.quality.value_audits import unpivot_maturity_buckets
from creditflow.queries.inputs import SETTINGS, QueryInputs
from creditflow.settings import RenegotiationMode
from creditflow.sinks.tables import write_table
from creditflow.sources.lookup_files import LookupFiles
from creditflow.storage import new_scratch_folder


def first_child_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null value of each information and collateral field per operation."""
    return (
        QueryInputs(spark, data_dir)
        .operations()
        .select("op_id", *INFO.columns, *COLLATERAL.columns)
    )


def maturity_bucket_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot non-null maturity buckets from the current or legacy layout into decimal amounts."""
    return unpivot_maturity_buckets(QueryInputs(spark, data_dir).operations())


def client_id_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replaced and zero-padded client IDs and the two-digit control type."""
    inputs = QueryInputs(spark, data_dir)
    matched = matching.attach_replacements(
        inputs.operations(), build_id_replacements(inputs.read("id_substitutions"))
    )
    return rules.normalize_client_ids(matched).select("op_id", "cd_1", "cpf", "tpctrl")


def client_exclusion_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag operations whose client is on the exclusion list for that contract or for all contracts."""
    inputs = QueryInputs(spark, data_dir)
    flagged = matching.flag_excluded(
        inputs.operations(), build_client_exclusions(inputs.read("id_exclusions"))
    )
    return flagged.select("op_id", "contract", "excluded")


def blocked_operation_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out operations that match a blocked (account, modality) pair."""
    inputs = QueryInputs(spark, data_dir)
    unblocked = matching.drop_blocked(inputs.operations(), inputs.blocked())
    return unblocked.select("op_id", "dt_data", "account", "modalidade")


def reneg_id_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join operations to active agreements, replacing the operation ID with the agreement ID on a match."""
    rewritten = rules.rewrite_renegotiated(
        _with_agreements(spark, data_dir), SETTINGS.renegotiation
    )
    return rewritten.select(
        "op_id", "renegotiated", "ipoc", "new_contract", "agreement_month", "amount"
    )


def reneg_info_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``INFO_ELEMENT`` mode: keep the operation ID and record the agreement in the information element."""
    policy = replace(SETTINGS.renegotiation, mode=RenegotiationMode.INFO_ELEMENT)
    rewritten = rules.rewrite_renegotiated(
        rules.rewrite_write_offs(_with_agreements(spark, data_dir)), policy
    )
    return rewritten.select(
        "op_id",
        "renegotiated",
        "ipoc",
        "info_cd",
        "info_ident",
        "info_valor",
        "info_qtd",
    )


def writeoff_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite write-offs without an agreement as regular exits and return the information fields."""
    return rules.rewrite_write_offs(_with_agreements(spark, data_dir)).select(
        "op_id",
        "written_off",
        "source_0316",
        "info_cd",
        "info_ident",
        "info_tp",
        "info_valor",
        "info_qtd",
    )


def special_feature_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's reported special-feature code and whether it was forced, cleared or kept."""
    rewritten = rules.rewrite_special_feature(QueryInputs(spark, data_dir).operations())
    return rewritten.select("op_id", "caracespecial", "outcome")


def route_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write full operation records partitioned by route and date, then read back their keys."""
    inputs = QueryInputs(spark, data_dir)
    operations = inputs.read("credit_ops").withColumn("account", account_key("contrt"))
    routed = matching.assign_route(operations, inputs.runoff())
    stored = write_table(
        routed, new_scratch_folder(spark, "routes"), ["route", "dt_data"]
    )
    return stored.select("op_id", "dt_data", "cd", "account", "route")


def run_match_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operations affected by each lookup and rule per date, to detect joins that match no rows."""
    inputs = QueryInputs(spark, data_dir)
    return report_matches(
        apply_lookups_and_rules(inputs.operations(), inputs.lookups(), SETTINGS)
    )


def missing_lookups_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per date and route with only the account extract; rules that need other lookups are no-ops."""
    inputs = QueryInputs(spark, data_dir)
    files = LookupFiles(
        {"accounts": inputs.path("account_lines")}, required=["accounts"]
    )
    lookups = derive_lookups(files.read_all(spark), SETTINGS)
    unblocked = apply_lookups_and_rules(inputs.operations(), lookups, SETTINGS).filter(
        ~col("blocked")
    )
    return unblocked.groupBy("dt_data", "route").agg(
        count("*").alias("operations"),
        *(
            count_if(flag).alias(flag)
            for flag in ("renegotiated", "excluded", "written_off")
        ),
        total(amount(col("vlrcontbr"))).alias("vlrcontbr"),
    )


def _with_agreements(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = QueryInputs(spark, data_dir)
    return matching.attach_agreements(inputs.operations(), inputs.agreements())
