"""Audit lookup tables for unparseable values, conflicting entries and keys that fail to match operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trim, when

from creditflow.functions.dates import dump_date, month_text
from creditflow.functions.text import account_key, contract_key, strip_leading_zeros
from creditflow.operators.accounts import aggregate_account_flags
from creditflow.operators.joins import join_lookup
from creditflow.operators.lookups import parse_runoff_flags
from creditflow.operators.renegotiations import filter_active_versions
from creditflow.settings import RenegotiationPolicy


def profile_dump_dates(dump: DataFrame) -> DataFrame:
    """Return each distinct raw value in the dump's two date columns, with its frequency and parsed date."""
    raw_dates = dump.unpivot(
        [], ["hor_atulz", "dat_procm"], "field", "raw_text"
    ).dropna()
    return (
        raw_dates.groupBy("field", "raw_text")
        .agg(count("*").alias("occurrences"))
        .withColumn("parsed", dump_date("raw_text"))
        .select(
            "field",
            "raw_text",
            "parsed",
            month_text("parsed").alias("month_text"),
            "occurrences",
        )
    )


def count_agreement_matches(agreements: DataFrame, operations: DataFrame) -> DataFrame:
    """Count the operations matching each agreement, and how many of them belong to a different client."""
    agreement_keys = agreements.select("contract", "client_cd")
    operation_keys = operations.select(contract_key("contrt").alias("contract"), "cd")
    matched = join_lookup(
        operation_keys, agreement_keys, ["contract"], "inner"
    ).withColumn("reached", lit(True))
    counts = (
        agreement_keys.unionByName(matched, allowMissingColumns=True)
        .groupBy("contract", "client_cd")
        .agg(
            count("reached").alias("operations"),
            count_if(trim("cd") != trim("client_cd")).alias("other_client"),
        )
    )
    status = when(col("operations") == 0, "no_operation").when(
        col("other_client") > 0, "other_client"
    )
    return counts.withColumn("status", status.otherwise("matched"))


def find_zero_padding_mismatches(
    operations: DataFrame, records: DataFrame
) -> DataFrame:
    """Return accounts that fail to match the extract only because of leading zeros, with the flags they miss.

    An account has at most 19 characters and thus at most 19 zero-padded variants, which bounds the join fan-out.
    """
    account_flags = aggregate_account_flags(records)
    accounts = operations.groupBy(account_key("contrt").alias("account")).agg(
        count("*").alias("operations")
    )
    unmatched = accounts.join(account_flags, "account", "left_anti")
    extract_accounts = account_flags.withColumnRenamed("account", "extract_account")
    join_condition = strip_leading_zeros("account") == strip_leading_zeros(
        "extract_account"
    )
    return unmatched.join(extract_accounts, join_condition).select(
        "account", "extract_account", "operations", "runoff", "blocked"
    )


def find_conflicting_keys(
    substitutions: DataFrame,
    runoff_list: DataFrame,
    dump: DataFrame,
    policy: RenegotiationPolicy,
) -> DataFrame:
    """Return raw lookup keys with conflicting values that deduplication has to resolve."""

    def select_pairs(name: str, df: DataFrame, key: str, value: Column) -> DataFrame:
        return df.select(
            lit(name).alias("lookup_name"),
            col(key).alias("lookup_key"),
            value.alias("value"),
        )

    runoff_flag = col("runoff").cast("int").cast("string")
    all_pairs = (
        select_pairs("substitution", substitutions, "cd", col("cdtratado"))
        .union(
            select_pairs(
                "runoff", parse_runoff_flags(runoff_list), "account", runoff_flag
            )
        )
        .union(
            select_pairs(
                "reneg",
                filter_active_versions(dump, policy),
                "contract",
                col("new_contract"),
            )
        )
    )
    value_counts = (
        all_pairs.dropna().groupBy("lookup_name", "lookup_key", "value").count()
    )
    return (
        value_counts.groupBy("lookup_name", "lookup_key")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("distinct_values") > 1)
    )
