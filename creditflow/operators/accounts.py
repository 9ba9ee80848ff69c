"""Parse and summarize the card processor's fixed-width account extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lpad,
    substring,
    trim,
    upper,
    when,
)

from creditflow.functions.text import KEY_LENGTH, account_key, first_integer
from creditflow.settings import AccountPolicy

# Record layout of the extract: 1-based start position and length of each field.
RECORD_FIELDS = {
    "org": (1, 3),
    "account": (7, 19),
    "status_1": (83, 1),
    "status_2": (84, 1),
    "days_late": (171, 5),
    "runoff": (592, 1),
}
MIN_RECORD_LENGTH = 175
CONTROL_ORGS = ("000", "999")
RUNOFF_FLAGS = ("S", "s")

LINE_CLASSES = ("short_lines", "control_lines", "blank_accounts", "records")


def decode_accounts(
    lines: DataFrame, policy: AccountPolicy = AccountPolicy()
) -> DataFrame:
    """Parse the account records in ``line_text`` into typed fields with ``runoff`` and ``blocked`` flags."""
    return _with_fields(lines.filter(_classify_line() == "records"), policy).drop(
        "line_text"
    )


def summarize_extract(
    lines: DataFrame, policy: AccountPolicy = AccountPolicy()
) -> DataFrame:
    """Count lines by class and distinct accounts (total, run-off and blocked) for each ``file_name``."""
    classified = _with_fields(lines, policy).withColumn("line_class", _classify_line())
    per_account = classified.groupBy(
        "file_name",
        "line_class",
        when(col("line_class") == "records", col("account")).alias("account"),
    ).agg(
        count("*").alias("lines"),
        bool_or("runoff").alias("runoff"),
        bool_or("blocked").alias("blocked"),
    )

    def count_lines(line_class: str) -> Column:
        return F.sum(when(col("line_class") == line_class, col("lines")).otherwise(0))

    is_account = col("account").isNotNull()
    return per_account.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        *(count_lines(line_class).alias(line_class) for line_class in LINE_CLASSES),
        count_if(is_account).alias("accounts"),
        count_if(is_account & col("runoff")).alias("runoff_accounts"),
        count_if(is_account & col("blocked")).alias("blocked_accounts"),
    )


def normalize_account_key(account: Column, policy: AccountPolicy) -> Column:
    """Zero-pad an account key for matching across sources, if the policy requires it. Empty keys stay empty."""
    if not policy.zero_fill:
        return account
    return when(account != "", lpad(account, KEY_LENGTH, "0")).otherwise(account)


def aggregate_account_flags(records: DataFrame) -> DataFrame:
    """Return one row per account, with ``runoff`` and ``blocked`` set if any of its records has that flag."""
    return records.groupBy("account").agg(
        *(bool_or(flag).alias(flag) for flag in ("runoff", "blocked"))
    )


def _extract_field(name: str) -> Column:
    return substring("line_text", *RECORD_FIELDS[name])


def _classify_line() -> Column:
    return (
        when(substring("line_text", MIN_RECORD_LENGTH, 1) == "", "short_lines")
        .when(_extract_field("org").isin(*CONTROL_ORGS), "control_lines")
        .when(account_key(_extract_field("account")) == "", "blank_accounts")
        .otherwise("records")
    )


def _with_fields(lines: DataFrame, policy: AccountPolicy) -> DataFrame:
    decoded = lines.withColumns(
        {
            "org": _extract_field("org"),
            "account": normalize_account_key(
                account_key(_extract_field("account")), policy
            ),
            "status_1": upper(trim(_extract_field("status_1"))),
            "status_2": upper(trim(_extract_field("status_2"))),
            "days_late": first_integer(_extract_field("days_late")),
            "runoff": _extract_field("runoff").isin(*RUNOFF_FLAGS),
        }
    )
    blocking_codes = [
        code
        for status in policy.blocking_statuses
        for code in (status.upper(), status.lower())
    ]
    has_blocking_status = _extract_field("status_1").isin(
        blocking_codes
    ) | _extract_field("status_2").isin(blocking_codes)
    return decoded.withColumn(
        "blocked", has_blocking_status | (col("days_late") > policy.tolerated_days_late)
    )
