"""Command-line interface with the ``deliver``, ``validate``, ``reconcile`` and ``query`` subcommands."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from creditflow import queries
from creditflow.layout import ROUTES, RUNOFF, RUNON
from creditflow.plans.control_totals import run_with_control_totals
from creditflow.plans.delivery import DeliveryJob
from creditflow.plans.reconciliation import (
    read_legacy_and_new_deliveries,
    sign_off,
    write_reconciliation_details,
)
from creditflow.plans.validation import (
    read_document_lines,
    validate_documents,
    validate_schema,
)
from creditflow.quality.delivered_files import read_delivered_lines
from creditflow.quality.schema_validation import load_bundled_xsd, require_valid
from creditflow.session import build_session
from creditflow.settings import (
    AccountPolicy,
    Institution,
    RenegotiationMode,
    RenegotiationPolicy,
    Settings,
)
from creditflow.sinks.delivery_folder import DeliveryFolder
from creditflow.sources.lookup_files import COLUMN_NAMES, FORMATS, LookupFiles
from creditflow.sources.text import Paths


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("creditflow").setLevel(logging.INFO)
    return arguments.command(build_session(), arguments)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``creditflow.queries``, keyed by name."""
    module_names = (
        module.name for module in iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    modules = [
        import_module(name) for name in module_names if not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _deliver(spark: SparkSession, arguments: argparse.Namespace) -> int:
    lookups = LookupFiles.in_folder(spark, arguments.lookups, arguments.require)
    lookups = replace(
        lookups, formats=dict(spec.partition("=")[::2] for spec in arguments.format)
    )
    if arguments.accounts:
        lookups = replace(
            lookups, paths={**lookups.paths, "accounts": arguments.accounts}
        )
    institution = Institution(
        arguments.institution_id,
        arguments.postal_code,
        arguments.contact_name,
        arguments.contact_email,
        arguments.contact_phone,
    )
    renegotiation = RenegotiationPolicy(
        as_of=arguments.as_of, mode=arguments.renegotiation_mode
    )
    job = DeliveryJob(
        source=arguments.source,
        lookups=lookups,
        output=arguments.output,
        settings=Settings(
            AccountPolicy(zero_fill=arguments.zero_fill_accounts),
            renegotiation,
            institution,
        ),
        file_names=_group_paths_by_route(arguments.runon_name, arguments.runoff_name),
        xsd=_resolve_xsd(arguments),
        deliver=arguments.deliver,
        idle_clients=arguments.idle_clients,
        single_file=arguments.single_file,
        keep_work=arguments.keep_work,
        keep_audit=arguments.keep_audit,
        resume=arguments.resume,
        allow_cut_off=arguments.allow_cut_off,
    )
    if arguments.control_totals:
        return _show_mismatches(run_with_control_totals(spark, job))
    dates = job.run(spark)
    if job.deliver:
        job.summarize(spark, dates).orderBy("dt_data", "route").show(
            2 * len(dates), truncate=False
        )
    return 0


def _validate(spark: SparkSession, arguments: argparse.Namespace) -> int:
    paths_by_route = _group_paths_by_route(arguments.runon, arguments.runoff)
    if bool(paths_by_route) == bool(arguments.parts):
        raise SystemExit(
            "name documents with --runon or --runoff, or else a folder of parts with --parts"
        )
    if arguments.parts:
        folder = DeliveryFolder(arguments.parts, single_file=False)
        lines_df = read_delivered_lines(spark, folder, folder.dates(spark))
    else:
        lines_df = read_document_lines(spark, paths_by_route)
    if lines_df.isEmpty():
        raise SystemExit(
            "there is nothing to validate: the documents are missing or empty"
        )
    extract_df, runoff_df = (
        LookupFiles({name: path}, required=[name]).read(spark, name) if path else None
        for name, path in (
            ("accounts", arguments.accounts),
            ("runoff", arguments.runoff_list),
        )
    )
    policy = AccountPolicy(zero_fill=arguments.zero_fill_accounts)
    results_df = validate_documents(
        lines_df, extract_df, arguments.output, policy, runoff_df
    )
    results_df.show(truncate=False, vertical=True)
    if xsd := _resolve_xsd(arguments):
        require_valid(validate_schema(lines_df, xsd, arguments.output))
    return 0 if results_df.filter("NOT passed").isEmpty() else 1


def _reconcile(spark: SparkSession, arguments: argparse.Namespace) -> int:
    lines_df = read_legacy_and_new_deliveries(
        spark,
        _group_paths_by_route(*arguments.legacy),
        _group_paths_by_route(*arguments.new),
        arguments.date,
    )
    comparison_df = sign_off(lines_df, arguments.output)
    if comparison_df.isEmpty():
        raise SystemExit("there is nothing to compare: no document has an operation")
    write_reconciliation_details(lines_df, arguments.output)
    return _show_mismatches(comparison_df)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result_df = available_queries()[arguments.name](spark, arguments.archive)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)
    return 0


def _show_mismatches(comparison_df: DataFrame) -> int:
    mismatches_df = comparison_df.filter("NOT agrees")
    mismatches_df.show(truncate=False)
    return 0 if mismatches_df.isEmpty() else 1


def _resolve_xsd(arguments: argparse.Namespace) -> str | None:
    if arguments.xsd:
        return arguments.xsd.read_text("utf-8-sig")
    return load_bundled_xsd() if arguments.check_schema else None


def _group_paths_by_route(
    runon: Paths | None, runoff: Paths | None
) -> dict[str, Paths]:
    return {
        route: paths for route, paths in {RUNON: runon, RUNOFF: runoff}.items() if paths
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creditflow", description="Monthly credit register jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    _add_deliver_arguments(subparsers.add_parser("deliver", help="run the monthly job"))
    _add_validate_arguments(
        subparsers.add_parser(
            "validate", help="check documents; the exit status is 1 if one fails"
        )
    )
    _add_reconcile_arguments(
        subparsers.add_parser(
            "reconcile", help="compare with legacy documents; 1 if they disagree"
        )
    )
    _add_query_arguments(
        subparsers.add_parser(
            "query", help="run one job or report on an archive of Parquet tables"
        )
    )
    return parser


def _add_deliver_arguments(parser: argparse.ArgumentParser) -> None:
    flag_kwargs = {"action": argparse.BooleanOptionalAction, "default": True}
    parser.set_defaults(command=_deliver)
    parser.add_argument(
        "--source", required=True, help="XML file, folder or glob pattern"
    )
    parser.add_argument(
        "--lookups",
        required=True,
        help=f"folder with any of: {', '.join(COLUMN_NAMES)}",
    )
    parser.add_argument(
        "--output", required=True, help="folder for all tables and deliveries"
    )
    parser.add_argument(
        "--accounts", help="account extract, if it is not in the lookup folder"
    )
    parser.add_argument(
        "--require",
        nargs="+",
        default=[],
        choices=COLUMN_NAMES,
        help="lookups that must exist",
    )
    parser.add_argument(
        "--format",
        nargs="+",
        default=[],
        metavar="LOOKUP=FORMAT",
        help=", ".join(FORMATS),
    )
    _add_zero_fill_argument(parser)
    _add_schema_arguments(parser)
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="yyyy-mm-dd; default today",
    )
    parser.add_argument(
        "--renegotiation-mode",
        type=RenegotiationMode,
        choices=RenegotiationMode,
        default=RenegotiationPolicy.mode,
    )
    parser.add_argument(
        "--institution-id",
        default=Institution.tax_id,
        help="receiver of continuing operations",
    )
    parser.add_argument("--postal-code", default=Institution.postal_code)
    for contact_field in ("name", "email", "phone"):
        parser.add_argument(
            f"--contact-{contact_field}",
            help="replaces the source's in the continuing document",
        )
    for route in ("runon", "runoff"):
        parser.add_argument(
            f"--{route}-name", help="file name of that document; may contain {date}"
        )
    parser.add_argument(
        "--deliver", **flag_kwargs, help="write the documents, audit file and report"
    )
    parser.add_argument(
        "--idle-clients",
        **flag_kwargs,
        help="deliver source clients that have no operations",
    )
    parser.add_argument(
        "--single-file", **flag_kwargs, help="join each text's parts into one file"
    )
    parser.add_argument(
        "--keep-work",
        **flag_kwargs,
        help="keep the normalized table, lookups and work datasets",
    )
    parser.add_argument(
        "--keep-audit", **flag_kwargs, help="keep the audit and modality sum datasets"
    )
    parser.add_argument(
        "--resume", action="store_true", help="start from the stored normalized table"
    )
    parser.add_argument(
        "--allow-cut-off",
        action="store_true",
        help="only warn of source files without their end",
    )
    parser.add_argument(
        "--control-totals",
        action="store_true",
        help="compare source and delivery; 1 if they differ",
    )


def _add_validate_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_validate)
    parser.add_argument("--runon", nargs="+", help="documents of continuing operations")
    parser.add_argument("--runoff", nargs="+", help="documents of run-off operations")
    parser.add_argument(
        "--parts", help="instead: a delivery folder written with --no-single-file"
    )
    parser.add_argument(
        "--accounts", help="account extract; without it two checks are skipped"
    )
    parser.add_argument(
        "--runoff-list",
        help="hand-kept run-off list, to judge routes as the monthly job does",
    )
    _add_zero_fill_argument(parser)
    parser.add_argument(
        "--output", required=True, help="folder for findings, examples and verdicts"
    )
    _add_schema_arguments(parser)


def _add_schema_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--check-schema",
        action="store_true",
        help="fail if a document breaks the bundled schema",
    )
    parser.add_argument(
        "--xsd",
        type=Path,
        help="fail if a document breaks this XML schema file, given in UTF-8",
    )


def _add_zero_fill_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--zero-fill-accounts",
        action="store_true",
        help="match accounts despite leading zeros",
    )


def _add_reconcile_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_reconcile)
    for producer in ("legacy", "new"):
        parser.add_argument(
            f"--{producer}",
            required=True,
            nargs=2,
            metavar=ROUTES,
            help="its two documents",
        )
    parser.add_argument(
        "--date", required=True, help="business date under which the evidence is stored"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the comparison, differences and sample",
    )


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_query)
    parser.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    parser.add_argument("--archive", required=True, help="folder of the tables")
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; otherwise its top is shown",
    )
