"""The job that validates delivered documents against all pre-submission rules."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from creditflow.functions.text import is_true
from creditflow.operators.accounts import decode_accounts
from creditflow.operators.lookups import runoff_accounts
from creditflow.operators.ordering import get_top_n_per_group
from creditflow.quality import document_checks as checks
from creditflow.quality.extract_checks import report_extract_matches
from creditflow.quality.lines import CLIENT_START, OPERATION_START, is_kind, with_kind
from creditflow.quality.schema_validation import (
    XmlSchema,
    schema_breaches,
    build_schema_results,
)
from creditflow.session import run_concurrently
from creditflow.settings import AccountPolicy
from creditflow.sinks.tables import write_table
from creditflow.sources.text import Paths, number_records, read_records
from creditflow.storage import materialize, scratch_scope

log = logging.getLogger(__name__)

EXAMPLES_PER_CHECK = 5


@dataclass(frozen=True)
class Check:
    """A validation rule's name, its column in the results, and whether a violation fails the document."""

    name: str
    column: str
    fatal: bool = True


ID_PREFIX_CHECK = Check("check_id_prefix", "id_prefix")
CHILD_ORDER_CHECK = Check("check_child_order", "child_order")
MISSING_STAGE_CHECK = Check("check_missing_stage", "missing_stage", fatal=False)
SMALL_CLIENTS_CHECK = Check("check_small_clients", "small_clients", fatal=False)
ROUTE_CONSISTENCY_CHECK = Check("check_route_consistency", "wrong_route")
BLOCKED_OPERATIONS_CHECK = Check("check_blocked_survivors", "blocked_survivors")
CHECKS = (
    ID_PREFIX_CHECK,
    CHILD_ORDER_CHECK,
    MISSING_STAGE_CHECK,
    SMALL_CLIENTS_CHECK,
    ROUTE_CONSISTENCY_CHECK,
    BLOCKED_OPERATIONS_CHECK,
)


def read_document_lines(
    spark: SparkSession, paths_by_route: Mapping[str, Paths]
) -> DataFrame:
    """Read and number the lines of each route's documents, using the file path as ``doc_name``."""
    dfs = (
        read_records(spark, paths).withColumn("route", lit(route))
        for route, paths in paths_by_route.items()
    )
    numbered_lines = number_records(reduce(DataFrame.union, dfs))
    return numbered_lines.select(
        "line_id", col("file_path").alias("doc_name"), "route", "line_text"
    )


def validate_documents(
    lines: DataFrame,
    extract: DataFrame | None,
    folder: str,
    policy: AccountPolicy = AccountPolicy(),
    runoff_list: DataFrame | None = None,
) -> DataFrame:
    """Run all checks, write ``findings``, ``examples`` and ``verdicts`` under ``folder``, and return ``verdicts``.

    Warns if the extract flags no accounts or matches nothing in a document, which would let any route pass.
    """
    spark = lines.sparkSession
    with scratch_scope(spark):
        context = materialize_line_context(lines)
        violations = find_violations(context, extract, policy, runoff_list)
        stored_violations, _ = run_concurrently(
            spark,
            lambda: write_table(violations, f"{folder}/findings", partitions=()),
            lambda: (
                None
                if extract is None
                else report_extract_matches(context, extract, policy)
            ),
        )
        results, _ = run_concurrently(
            spark,
            lambda: write_table(
                build_validation_results(context, stored_violations),
                f"{folder}/verdicts",
                partitions=(),
            ),
            lambda: write_table(
                select_violation_examples(stored_violations),
                f"{folder}/examples",
                partitions=(),
            ),
        )
    return results


def validate_schema(lines: DataFrame, xsd: str, folder: str) -> DataFrame:
    """Write all schema violations to ``schema_breaches`` under ``folder`` and return one result per document."""
    with scratch_scope(lines.sparkSession):
        violations = schema_breaches(lines, XmlSchema(lines.sparkSession, xsd))
        stored_violations = write_table(
            violations, f"{folder}/schema_breaches", partitions=()
        )
    return build_schema_results(lines, stored_violations)


def materialize_line_context(lines: DataFrame) -> DataFrame:
    """Materialize each line's parsed fields and context so that checks do not have to reparse the text."""
    return materialize(
        checks.with_context(checks.extract_line_fields(with_kind(lines))), "lines"
    )


def find_violations(
    context: DataFrame,
    extract: DataFrame | None,
    policy: AccountPolicy = AccountPolicy(),
    runoff_list: DataFrame | None = None,
) -> DataFrame:
    """Return one row per violation, with ``doc_name``, ``check_name``, ``line_id`` and ``line_no``.

    ``extract`` holds the account extract's lines; if it is missing or empty, the two checks that need it are skipped.
    Routes are validated against the extract and, if given, the manual ``runoff_list``. The monthly job uses both.
    """
    violations_by_check = {
        ID_PREFIX_CHECK: checks.find_id_prefix_mismatches(context),
        CHILD_ORDER_CHECK: checks.find_out_of_order_children(context),
        MISSING_STAGE_CHECK: checks.missing_stages(context),
        SMALL_CLIENTS_CHECK: checks.small_clients(context),
    }
    if extract is None or extract.isEmpty():
        log.warning(
            "there is no account extract; %s and %s are skipped",
            ROUTE_CONSISTENCY_CHECK.name,
            BLOCKED_OPERATIONS_CHECK.name,
        )
    else:
        accounts = decode_accounts(extract, policy)
        runoff = (
            accounts.filter("runoff")
            if runoff_list is None
            else runoff_accounts(accounts, runoff_list)
        )
        violations_by_check[ROUTE_CONSISTENCY_CHECK] = checks.find_misrouted_operations(
            context, runoff, policy
        )
        violations_by_check[BLOCKED_OPERATIONS_CHECK] = checks.blocked_survivors(
            context, accounts, policy
        )
    violation_dfs = (
        df.select("doc_name", lit(check.name).alias("check_name"), "line_id", "line_no")
        for check, df in violations_by_check.items()
    )
    return reduce(DataFrame.union, violation_dfs)


def select_violation_examples(violations: DataFrame) -> DataFrame:
    """Return the first few violations per document and check, each with its group's total violation count."""
    group_keys = ["doc_name", "check_name"]
    counts = violations.groupBy(*group_keys).agg(count("*").alias("violations"))
    examples = get_top_n_per_group(
        violations, group_keys, ["line_id"], EXAMPLES_PER_CHECK, "example_no"
    )
    return examples.join(counts, group_keys).select(
        *group_keys, "example_no", "line_id", "line_no", "violations"
    )


def build_validation_results(context: DataFrame, violations: DataFrame) -> DataFrame:
    """Return each document's size metrics and violation counts per check.

    ``passed`` is true if the document ends with its root end tag and has no fatal violations.
    """
    last_nonblank, last_end_tag = (
        F.max(when(col(flag), col("line_id"))) for flag in ("filled", "ends_document")
    )
    document_metrics = context.groupBy("doc_name").agg(
        count("*").alias("line_count"),
        count_if(is_kind(CLIENT_START)).alias("clients"),
        count_if(is_kind(OPERATION_START)).alias("operations"),
        is_true(last_nonblank == last_end_tag).alias("closed"),
    )
    violation_counts = violations.groupBy("doc_name").agg(
        *(
            count_if(col("check_name") == check.name).alias(check.column)
            for check in CHECKS
        )
    )
    no_fatal_violations = reduce(
        and_, (col(check.column) == 0 for check in CHECKS if check.fatal)
    )
    return (
        document_metrics.join(violation_counts, "doc_name", "left")
        .fillna(0, [check.column for check in CHECKS])
        .withColumn("passed", col("closed") & no_fatal_violations)
    )
