"""Queries that parse, clean and audit the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditflow.operators.accounts import summarize_extract
from creditflow.operators.lookups import build_lookup_entries
from creditflow.plans.lookup_tables import report_dump
from creditflow.plans.restore import restore_extract, restore_lookup_files
from creditflow.quality import lookup_audits
from creditflow.queries.inputs import SETTINGS, QueryInputs
from creditflow.sources.lookup_files import (
    KEY_VALUE_LOOKUPS,
    LookupFiles,
    extract_key_value_entries,
)
from creditflow.storage import new_scratch_folder


def lookup_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five cleaned lookups built from the text extract, dump and four lists, and return their entries."""
    inputs = QueryInputs(spark, data_dir)
    extract_dir = new_scratch_folder(spark, "extract")
    restore_extract(inputs.read("account_lines"), extract_dir)
    tables = inputs.lookup_files()
    files = LookupFiles(
        {**tables.paths, "accounts": extract_dir},
        formats={**tables.formats, "accounts": "text"},
    )
    return build_lookup_entries(inputs.stored_lookups(files))


def sent_lookups_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup tables from raw files: the fixed-width extract and upstream CSV and JSON files."""
    inputs = QueryInputs(spark, data_dir)
    landing_dir = new_scratch_folder(spark, "landing")
    extract_lines = inputs.read("account_lines").withColumn(
        "lookup_name", lit("accounts")
    )
    lookup_lines = inputs.read("lookup_lines").filter(
        col("lookup_name").isin(*KEY_VALUE_LOOKUPS)
    )
    restore_lookup_files(lookup_lines.unionByName(extract_lines), landing_dir)
    return build_lookup_entries(
        inputs.stored_lookups(LookupFiles.in_folder(spark, landing_dir))
    )


def lookup_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct entries from CSV or JSON Lines lookup files with varying column names."""
    return extract_key_value_entries(QueryInputs(spark, data_dir).read("lookup_lines"))


def account_file_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width account extract into typed records with run-off and blocked flags."""
    return QueryInputs(spark, data_dir).account_records().drop("file_name")


def account_file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts by parse outcome and flagged account counts for each account extract."""
    return summarize_extract(
        QueryInputs(spark, data_dir).read("account_lines"), SETTINGS.accounts
    )


def runoff_account_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run-off accounts and their source: the extract, the manually maintained list or both."""
    return QueryInputs(spark, data_dir).runoff()


def blocked_account_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blocked (account, modality) pairs and their source: the extract, the list or both."""
    return QueryInputs(spark, data_dir).blocked()


def reneg_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the renegotiation dump with its parsed date, or null if unparseable."""
    return lookup_audits.profile_dump_dates(
        QueryInputs(spark, data_dir).read("reneg_dump")
    )


def reneg_active_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest active agreement for each renegotiated contract."""
    return QueryInputs(spark, data_dir).agreements()


def reneg_load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, active rows and unparsed dates in the renegotiation dump; warn if no rows are active."""
    return report_dump(
        QueryInputs(spark, data_dir).read("reneg_dump"), SETTINGS.renegotiation
    )


def reneg_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each active agreement matches its own client's operations, another client's, or none."""
    inputs = QueryInputs(spark, data_dir)
    return lookup_audits.count_agreement_matches(
        inputs.agreements(), inputs.read("credit_ops")
    )


def account_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operation account keys that fail to join to the extract only because of leading zeros."""
    inputs = QueryInputs(spark, data_dir)
    return lookup_audits.find_zero_padding_mismatches(
        inputs.read("credit_ops"), inputs.account_records()
    )


def lookup_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup keys with conflicting values."""
    read = QueryInputs(spark, data_dir).read
    return lookup_audits.find_conflicting_keys(
        read("id_substitutions"),
        read("runoff_list"),
        read("reneg_dump"),
        SETTINGS.renegotiation,
    )
