"""Validation queries for delivered documents, and reconciliation against the legacy system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditflow.layout import ROUTES
from creditflow.plans.reconciliation import sign_off
from creditflow.plans.validation import (
    select_violation_examples,
    find_violations,
    materialize_line_context,
    validate_documents,
    validate_schema,
)
from creditflow.quality import document_checks as checks
from creditflow.quality import legacy
from creditflow.quality.delivered_files import read_delivered_lines
from creditflow.quality.extract_checks import report_extract_matches
from creditflow.quality.lines import filter_by_kind, with_kind
from creditflow.quality.schema_validation import (
    XmlSchema,
    summarize_schema_violations,
    schema_breaches,
)
from creditflow.queries.inputs import SETTINGS, QueryInputs
from creditflow.sinks.tables import write_table
from creditflow.storage import job_folder, new_scratch_folder


def delivery_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pre-submission checks, write the violations, and return a pass/fail result per document."""
    read = QueryInputs(spark, data_dir).read
    output_dir = new_scratch_folder(spark, "validation")
    return validate_documents(
        read("delivered_lines"), read("account_lines"), output_dir, SETTINGS.accounts
    )


def delivery_self_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver this month's documents, then validate the output files using the same run-off accounts as the job."""
    inputs = QueryInputs(spark, data_dir)
    with job_folder(spark, "validation") as output_dir:
        lines = read_delivered_lines(spark, *inputs.deliver_documents(ROUTES))
        account_lines = inputs.read("account_lines")
        runoff_list = inputs.read("runoff_list")
        return validate_documents(
            lines, account_lines, output_dir, SETTINGS.accounts, runoff_list
        )


def extract_match_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, whether the account extract flags any accounts and matches any operations."""
    line_fields = checks.extract_line_fields(
        with_kind(_read_delivered_lines(spark, data_dir))
    )
    return report_extract_matches(
        line_fields,
        QueryInputs(spark, data_dir).read("account_lines"),
        SETTINGS.accounts,
    )


def violation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five violations per document and rule, with their line numbers."""
    read = QueryInputs(spark, data_dir).read
    with job_folder(spark, "findings") as output_dir:
        violations = find_violations(
            materialize_line_context(read("delivered_lines")),
            read("account_lines"),
            SETTINGS.accounts,
        )
        return select_violation_examples(
            write_table(violations, output_dir, partitions=())
        )


def output_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every header, client and operation against the current XSD; any violation fails the document."""
    return validate_schema(
        _read_delivered_lines(spark, data_dir),
        QueryInputs(spark, data_dir).xsd(),
        new_scratch_folder(spark, "schema"),
    )


def schema_breach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize violations of the current XSD by document, element and error, with count and first occurrence."""
    schema = XmlSchema(spark, QueryInputs(spark, data_dir).xsd())
    return summarize_schema_violations(
        schema_breaches(_read_delivered_lines(spark, data_dir), schema)
    )


def check_id_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations whose id does not start with the institution id in the document header."""
    violations = checks.find_id_prefix_mismatches(
        _read_line_fields(spark, data_dir, checks.ID_PREFIX_KINDS)
    )
    return violations.select("line_id", "doc_name", "header_id", "ipoc")


def check_child_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child elements of operations that are not in the required order."""
    violations = checks.find_out_of_order_children(
        checks.with_context(
            _read_line_fields(spark, data_dir, checks.CHILD_ORDER_KINDS)
        )
    )
    return violations.select(
        "line_id", "doc_name", "op_line_id", "child_rank", "highest_rank"
    )


def check_missing_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations that declare an accounting stage but have neither a complete allocation nor an exit."""
    violations = checks.missing_stages(
        checks.with_context(
            _read_line_fields(spark, data_dir, checks.MISSING_STAGE_KINDS)
        )
    )
    return violations.select("line_id", "doc_name", "op_line_id", "operation.contrt")


def check_small_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client blocks with a total below the reporting threshold and no exit."""
    violations = checks.small_clients(
        checks.with_context(
            _read_line_fields(spark, data_dir, checks.SMALL_CLIENT_KINDS)
        )
    )
    return violations.select("line_id", "doc_name", "cli_line_id", "client.cd", "total")


def check_route_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations delivered on the wrong route according to the account extract."""
    runoff_records = QueryInputs(spark, data_dir).account_records().filter("runoff")
    violations = checks.find_misrouted_operations(
        _read_line_fields(spark, data_dir, checks.ACCOUNT_KINDS),
        runoff_records,
        SETTINGS.accounts,
    )
    return violations.select("line_id", "doc_name", "route", "account")


def check_blocked_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations that were delivered despite being blocked by the account extract."""
    account_records = QueryInputs(spark, data_dir).account_records()
    violations = checks.blocked_survivors(
        _read_line_fields(spark, data_dir, checks.ACCOUNT_KINDS),
        account_records,
        SETTINGS.accounts,
    )
    return violations.select("line_id", "doc_name", "account")


def check_document_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each document ends with its closing tag and declares the correct client count."""
    return checks.validate_document_structure(
        with_kind(_read_delivered_lines(spark, data_dir))
    )


def legacy_reconciliation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile legacy and new counts and sums per modality, and write the result as sign-off evidence."""
    return sign_off(
        _read_delivered_lines(spark, data_dir), new_scratch_folder(spark, "sign-off")
    )


def legacy_operation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose delivered lines differ between the legacy system and the new job."""
    return legacy.find_differing_contracts(_read_delivered_lines(spark, data_dir))


def legacy_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample twenty contracts per date and modality, with legacy and new lines side by side."""
    return legacy.sample_contracts(_read_delivered_lines(spark, data_dir))


def _read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return QueryInputs(spark, data_dir).read("delivered_lines")


def _read_line_fields(
    spark: SparkSession, data_dir: str, kinds: Sequence[str]
) -> DataFrame:
    return checks.extract_line_fields(
        filter_by_kind(_read_delivered_lines(spark, data_dir), *kinds)
    )
