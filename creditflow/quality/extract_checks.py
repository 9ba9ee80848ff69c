"""Coverage checks for the account extract.

An extract with shifted field offsets still loads as text, but flags no accounts or matches no operations. This silently
disables routing, blocking and the checks that validate them. These reports log warnings and never fail a run.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from creditflow.functions.text import account_key
from creditflow.layout import RUNOFF
from creditflow.operators.accounts import (
    aggregate_account_flags,
    normalize_account_key,
    decode_accounts,
    summarize_extract,
)
from creditflow.operators.joins import join_lookup
from creditflow.quality.lines import OPERATION_START, is_kind
from creditflow.settings import AccountPolicy
from creditflow.sinks.run_log import log_summary
from creditflow.storage import materialize

log = logging.getLogger(__name__)

# Number of operations to check for a match before joining all accounts. Only affects performance.
_OPERATION_SAMPLE_SIZE = 100


def compute_extract_counts(extract: DataFrame, policy: AccountPolicy) -> Row:
    """Log and return counts of lines, skipped lines, run-off accounts and blocked accounts across all extract files."""
    metrics = {
        "extract_lines": col("line_count"),
        "skipped_lines": col("short_lines") + col("control_lines"),
        "runoff_accounts": col("runoff_accounts"),
        "blocked_accounts": col("blocked_accounts"),
    }
    combined_summary = summarize_extract(
        extract.withColumn("file_name", lit("")), policy
    )
    counts = combined_summary.agg(
        *(zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items())
    ).first()
    log.info(
        "account extract: %s", ", ".join(f"{name}={counts[name]}" for name in metrics)
    )
    return counts


def check_extract_coverage(
    extract: DataFrame, operations: DataFrame, policy: AccountPolicy
) -> None:
    """Warn if the monthly job's extract lacks run-off or blocked accounts, or matches no flat ``operations``."""
    counts = compute_extract_counts(extract, policy)
    for kind, account_count in (
        ("run-off", counts.runoff_accounts),
        ("blocked", counts.blocked_accounts),
    ):
        if not account_count:
            log.warning("the account extract has no %s account; check its layout", kind)
    operation_accounts = operations.select(
        normalize_account_key(col("account"), policy).alias("account")
    )
    if not _has_common_account(
        operation_accounts, decode_accounts(extract, policy).select("account")
    ):
        log.warning(
            "the account extract matches no operation; check its layout and leading zeros"
        )


def report_extract_matches(
    line_fields: DataFrame, extract: DataFrame, policy: AccountPolicy
) -> DataFrame:
    """Return extract counts, match counts and a ``status`` per document and route.

    Expects the output of ``extract_line_fields``. Logs a warning for any status other than ``ok``.
    """
    counts = compute_extract_counts(extract, policy)
    account = normalize_account_key(account_key("contrt"), policy)
    operation_counts = line_fields.groupBy(
        "doc_name", "route", account.alias("account")
    ).agg(count_if(is_kind(OPERATION_START)).alias("operations"))

    def count_operations_where(condition: Column) -> Column:
        return F.sum(when(condition, col("operations")).otherwise(0))

    matches = (
        join_lookup(
            operation_counts,
            aggregate_account_flags(decode_accounts(extract, policy)),
            ["account"],
        )
        .groupBy("doc_name", "route")
        .agg(
            *(
                lit(value).cast("long").alias(name)
                for name, value in counts.asDict().items()
            ),
            F.sum("operations").alias("operations"),
            count_operations_where(col("runoff").isNotNull()).alias("known_operations"),
            count_operations_where(col("runoff")).alias("runoff_matches"),
        )
    )
    match_count = when(col("route") == RUNOFF, col("runoff_matches")).otherwise(
        col("known_operations")
    )
    status = (
        when(col("runoff_accounts") == 0, "no_runoff_accounts")
        .when(col("blocked_accounts") == 0, "no_blocked_accounts")
        .when((col("operations") > 0) & (match_count == 0), "no_match")
        .otherwise("ok")
    )
    report = materialize(matches.withColumn("status", status), "extract-matches")
    warnings_by_status = report.filter(col("status") != "ok").groupBy("status")
    summary = warnings_by_status.agg(
        count("*").alias("documents"), F.min("doc_name").alias("such_as")
    )
    log_summary(log, "check the account extract's layout", summary, logging.WARNING)
    return report


def _has_common_account(
    operation_accounts: DataFrame, extract_accounts: DataFrame
) -> bool:
    """Check for a shared account, shuffling both sides in full only if an initial sample has no match."""
    sample_accounts = [
        row.account for row in operation_accounts.take(_OPERATION_SAMPLE_SIZE)
    ]
    if not extract_accounts.filter(col("account").isin(sample_accounts)).isEmpty():
        return True
    return (
        not operation_accounts.distinct()
        .join(extract_accounts.distinct(), "account")
        .isEmpty()
    )
