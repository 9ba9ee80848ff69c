"""Build the five lookup tables, each deduplicated by key so that joins cannot duplicate operations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, trim

from creditflow.functions.text import (
    KEY_LENGTH,
    account_key,
    contract_key,
    zero_pad_keep_first,
)
from creditflow.operators.accounts import normalize_account_key, decode_accounts
from creditflow.operators.renegotiations import active_agreements
from creditflow.settings import AccountPolicy, Settings

LOOKUP_TABLES = ("runoff", "blocked", "reneg", "substitution", "exclusion")


@dataclass(frozen=True)
class Lookups:
    """The cleaned lookup tables, plus the raw account ``extract`` lines that feed ``runoff`` and ``blocked``."""

    runoff: DataFrame
    blocked: DataFrame
    reneg: DataFrame
    substitution: DataFrame
    exclusion: DataFrame
    extract: DataFrame


def derive_lookups(raw: Mapping[str, DataFrame], settings: Settings) -> Lookups:
    """Build all cleaned lookups from the raw DataFrames returned by ``LookupFiles.read_all``."""
    account_records = decode_accounts(raw["accounts"], settings.accounts)
    return Lookups(
        runoff=runoff_accounts(account_records, raw["runoff"]),
        blocked=build_blocked_pairs(account_records, raw["blocked"], settings.accounts),
        reneg=active_agreements(raw["reneg"], settings.renegotiation),
        substitution=build_id_replacements(raw["substitution"]),
        exclusion=build_client_exclusions(raw["exclusion"]),
        extract=raw["accounts"],
    )


def parse_runoff_flags(runoff_list: DataFrame) -> DataFrame:
    """Parse the manually maintained list into ``account`` and ``runoff``; a null flag means run-off."""
    flag = col("flag")
    return runoff_list.filter(col("conta").isNotNull()).select(
        zero_pad_keep_first("conta", KEY_LENGTH).alias("account"),
        (flag.isNull() | flag.rlike(r"\A\s*\+?0*1(?:\.\d*)?\s*\z")).alias("runoff"),
    )


def runoff_accounts(account_records: DataFrame, runoff_list: DataFrame) -> DataFrame:
    """Return the accounts flagged as run-off by any extract record or list row."""
    return _merge_sources(
        account_records.filter("runoff").select("account"),
        parse_runoff_flags(runoff_list).filter("runoff").select("account"),
    )


def build_blocked_pairs(
    account_records: DataFrame,
    blocked_list: DataFrame,
    policy: AccountPolicy = AccountPolicy(),
) -> DataFrame:
    """Return the (account, modality) pairs that must not be reported."""
    default_modality = lit(policy.blocked_modality)
    return _merge_sources(
        account_records.filter("blocked").select(
            "account", default_modality.alias("modalidade")
        ),
        blocked_list.filter(col("num_cta_catao").isNotNull()).select(
            normalize_account_key(account_key("num_cta_catao"), policy).alias(
                "account"
            ),
            coalesce(trim("modalidade"), default_modality).alias("modalidade"),
        ),
    )


def build_id_replacements(substitutions: DataFrame) -> DataFrame:
    """Return the ``replacement`` for each client id, taking the minimum if several are listed."""
    valid_df = substitutions.filter(
        col("cd").isNotNull() & col("cdtratado").isNotNull()
    )
    return valid_df.groupBy("cd").agg(F.min("cdtratado").alias("replacement"))


def build_client_exclusions(exclusions: DataFrame) -> DataFrame:
    """Return the excluded (client, contract) pairs; a null ``contract`` excludes all of the client's contracts."""
    valid_df = exclusions.filter(col("cd").isNotNull())
    return valid_df.select("cd", contract_key("contrt").alias("contract")).distinct()


def build_lookup_entries(lookups: Lookups) -> DataFrame:
    """Union all five tables into rows of ``lookup_name``, ``lookup_key`` and ``lookup_value``."""

    def select_entries(name: str, key: str, value: Column) -> DataFrame:
        return getattr(lookups, name).select(
            lit(name).alias("lookup_name"),
            col(key).alias("lookup_key"),
            value.alias("lookup_value"),
        )

    return (
        select_entries("runoff", "account", lit("1"))
        .union(select_entries("blocked", "account", col("modalidade")))
        .union(select_entries("reneg", "contract", col("new_contract")))
        .union(select_entries("substitution", "cd", col("replacement")))
        .union(select_entries("exclusion", "cd", col("contract")))
    )


def _merge_sources(extract_df: DataFrame, list_df: DataFrame) -> DataFrame:
    """Union and deduplicate both inputs, flagging each row's sources in ``in_extract`` and ``in_list``."""
    combined = extract_df.withColumn("listed", lit(False)).unionByName(
        list_df.withColumn("listed", lit(True))
    )
    return combined.groupBy(*extract_df.columns).agg(
        bool_or(~col("listed")).alias("in_extract"), bool_or("listed").alias("in_list")
    )
