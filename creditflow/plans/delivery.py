"""The monthly job that builds datasets and regulatory files from source XML and lookup files.

Output folder layout::

    normalized/             the table from which everything else is derived
    lookups/<name>/         the five cleaned lookup tables
    quarantine/             malformed client blocks
    schema_breaches/        XML schema violations, if a schema is given
    datasets/<name>/        the seven downstream datasets
    delivery/dt_data=<d>/   two XML documents, the audit file and three report tables

An ``_OUTDATED`` marker file identifies a stale table from an earlier run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from creditflow.functions.amounts import TOTAL_TYPE, coalesce_zero
from creditflow.layout import ROUTES
from creditflow.operators.documents import (
    audit_lines,
    build_audit_rows,
    render_document_lines,
    render_report_lines,
)
from creditflow.operators.lookups import LOOKUP_TABLES, Lookups
from creditflow.operators.totals import modality_sums
from creditflow.plans.datasets import (
    AUDIT_DATASETS,
    WORK_DATASETS,
    write_dataset,
    write_datasets,
)
from creditflow.plans.lookup_tables import build_lookup_tables, store_lookups
from creditflow.plans.normalization import (
    NormalizedRegister,
    check_source_files,
    read_normalized,
    quarantine,
    write_normalized,
)
from creditflow.quality.delivered_files import (
    count_audit_lines,
    compute_document_metrics,
    read_reports,
)
from creditflow.quality.extract_checks import check_extract_coverage
from creditflow.quality.schema_validation import SchemaValidationError, XmlSchema
from creditflow.session import run_concurrently, wide_row_settings
from creditflow.settings import Settings
from creditflow.sinks.delivery_folder import DeliveryFolder
from creditflow.sinks.tables import is_current, mark_stale, write_table
from creditflow.sources.lookup_files import LookupFiles
from creditflow.sources.register import ParsedSource, parse_files
from creditflow.storage import materialize, new_scratch_folder, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedInputs:
    """A job's parsed source and cleaned lookups, reusable across runs with different options."""

    source: ParsedSource
    lookups: Lookups


@dataclass(frozen=True)
class DeliveryJob:
    """The inputs, output location and options of a delivery run.

    Attributes:
        source: An XML file, a folder of XML files, a glob pattern, or a callable that returns the parsed source.
        lookups: The lookup files.
        output: The root folder for all output.
        settings: As-of date, institution, contacts and other business parameters.
        file_names: Overrides for the delivered file names in ``DEFAULT_FILE_NAMES``.
        xsd: XML schema text to validate the documents against before anything is delivered.
        deliver: Whether to write the delivery folder.
        idle_clients: Whether to deliver source clients that have no operations, each with one empty operation.
        single_file: Whether to write each text output as a single file rather than a folder of ordered part files.
        keep_work: Whether to keep the normalized table, the lookups and the five work datasets.
        keep_audit: Whether to keep the audit and modality sum datasets.
        resume: Whether to resume from a fully written normalized table, if one exists.
        allow_empty: Whether a source with no XML files may overwrite the tables with empty ones.
        allow_cut_off: Whether to warn instead of fail when a source file is truncated before its end tag.
    """

    source: str | Callable[[], ParsedSource]
    lookups: LookupFiles
    output: str
    settings: Settings = field(default_factory=Settings)
    file_names: dict[str, str] = field(default_factory=dict)
    xsd: str | None = None
    deliver: bool = True
    idle_clients: bool = True
    single_file: bool = True
    keep_work: bool = True
    keep_audit: bool = True
    resume: bool = False
    allow_empty: bool = False
    allow_cut_off: bool = False

    @property
    def folder(self) -> DeliveryFolder:
        return DeliveryFolder(
            f"{self.output}/delivery", self.file_names, self.single_file
        )

    @property
    def tables(self) -> dict[str, str]:
        """The paths of the normalized table and the seven datasets, keyed by name."""
        dataset_paths = {
            name: f"{self.output}/datasets/{name}"
            for name in (*WORK_DATASETS, *AUDIT_DATASETS)
        }
        return {"normalized": f"{self.output}/normalized", **dataset_paths}

    @property
    def lookup_tables(self) -> dict[str, str]:
        """The paths of the five cleaned lookup tables, keyed by name."""
        return {name: f"{self.output}/lookups/{name}" for name in LOOKUP_TABLES}

    def prepare(self, spark: SparkSession) -> PreparedInputs:
        """Read the source and lookups and log their diagnostics once, for reuse by runs with the same settings.

        The result is materialized in scratch space and is valid until the enclosing scratch scope exits.
        """
        with wide_row_settings(spark):
            source, lookups = run_concurrently(
                spark,
                lambda: self.parse_source(spark),
                lambda: build_lookup_tables(
                    spark,
                    self.lookups,
                    new_scratch_folder(spark, "lookups"),
                    self.settings,
                ),
            )
            rejected, _ = run_concurrently(
                spark,
                lambda: materialize(source.rejected, "rejected"),
                lambda: check_extract_coverage(
                    lookups.extract, source.operations, self.settings.accounts
                ),
            )
        return PreparedInputs(replace(source, rejected=rejected), lookups)

    def run(
        self, spark: SparkSession, prepared: PreparedInputs | None = None
    ) -> list[str]:
        """Run all steps, clean up scratch data and return the business dates that were processed.

        Documents are validated and delivered first, so a validation failure leaves the previous delivery intact.
        """
        if self.deliver:
            self.folder.check_writable(spark)
        with scratch_scope(spark), wide_row_settings(spark):
            register = self.normalize(spark, prepared)
            audit, sums, *_ = run_concurrently(
                spark,
                lambda: self._write_evidence(
                    build_audit_rows(register.operations), "audit"
                ),
                lambda: self._write_evidence(
                    modality_sums(register.operations), "modality_sums"
                ),
                lambda: self.deliver_documents(register),
                lambda: self._write_work_datasets(register),
            )
            if self.deliver:
                run_concurrently(
                    spark,
                    lambda: self.folder.write(audit_lines(audit, register.headers)),
                    lambda: self.folder.write(render_report_lines(sums)),
                )
            self._retire_dropped(spark)
            return register.dates()

    def normalize(
        self, spark: SparkSession, prepared: PreparedInputs | None = None
    ) -> NormalizedRegister:
        """Build the normalized table and mark all earlier tables stale, or resume from the existing table.

        This is the first step, and the only one that reads the source and lookups, unless they are ``prepared``.
        """
        if self.resume and (
            existing := read_normalized(spark, self.tables["normalized"])
        ):
            log.info("resuming from the normalized table in %s", self.output)
            return existing
        mark_stale(spark, self.tables["normalized"])
        work_folder = self._place(spark, self.keep_work)
        with scratch_scope(spark), wide_row_settings(spark):
            source, lookups = run_concurrently(
                spark,
                lambda: self._accept_source(spark, prepared),
                lambda: self._store_lookups(spark, prepared, f"{work_folder}/lookups"),
            )
            for path in self.tables.values():
                mark_stale(spark, path)
            tasks = [
                lambda: write_normalized(
                    source, lookups, self.settings, f"{work_folder}/normalized"
                )
            ]
            if not prepared:
                tasks.append(
                    lambda: check_extract_coverage(
                        lookups.extract, source.operations, self.settings.accounts
                    )
                )
            register, *_ = run_concurrently(spark, *tasks)
            return register

    def parse_source(self, spark: SparkSession) -> ParsedSource:
        return (
            self.source() if callable(self.source) else parse_files(spark, self.source)
        )

    def deliver_documents(
        self, register: NormalizedRegister, routes: Sequence[str] = ROUTES
    ) -> None:
        """Write all documents, or none if any would be malformed or violate the schema."""
        if self.deliver:
            operations = (
                register.operations
                if self.idle_clients
                else register.operations.dropna(subset="op_pos")
            )
            with wide_row_settings(operations.sparkSession):
                lines = render_document_lines(
                    operations, register.headers, self.settings.institution, routes
                )
                if self.xsd:
                    self._require_schema(lines)
                self.folder.write(lines)

    def inventory(self, spark: SparkSession) -> dict[str, int | None]:
        """Count the rows per table, delivered operations and audit lines currently in the output folder.

        The count is ``None`` for a missing, incomplete or stale table.
        """

        def count_rows(path: str) -> int | None:
            return (
                spark.read.schema("cd string").parquet(path).count()
                if is_current(spark, path)
                else None
            )

        def sum_column(df: DataFrame, column: str) -> int:
            return df.agg(F.sum(column)).first()[0] or 0

        dates = self.folder.dates(spark)
        count_tasks = {
            **{name: partial(count_rows, path) for name, path in self.tables.items()},
            "documents": lambda: sum_column(
                compute_document_metrics(spark, self.folder, dates), "operations"
            ),
            "audit_files": lambda: sum_column(
                count_audit_lines(spark, self.folder, dates), "audit_lines"
            ),
        }
        return dict(zip(count_tasks, run_concurrently(spark, *count_tasks.values())))

    def summarize(self, spark: SparkSession, dates: Sequence[str]) -> DataFrame:
        """Return one row of control totals per document, computed from the delivered files."""
        amount_columns = ("vlrcontr", "vlrcontbr")
        report_totals = (
            read_reports(spark, self.folder, dates)
            .groupBy("dt_data", col("dataset").alias("route"))
            .agg(*(F.sum(name).alias(name) for name in amount_columns))
        )
        return (
            compute_document_metrics(spark, self.folder, dates)
            .join(count_audit_lines(spark, self.folder, dates), "dt_data")
            .join(report_totals, ["dt_data", "route"], "left")
            .select(
                "dt_data",
                "route",
                "total_cli",
                "operations",
                "audit_lines",
                *(
                    coalesce_zero(col(name), TOTAL_TYPE).alias(name)
                    for name in amount_columns
                ),
            )
        )

    def _accept_source(
        self, spark: SparkSession, prepared: PreparedInputs | None
    ) -> ParsedSource:
        """Load and validate the source, and quarantine malformed blocks.

        The quarantine table is written before the normalized table, because a resumed run cannot recreate it.
        """
        source = prepared.source if prepared else self.parse_source(spark)
        if (
            not self.allow_empty
            and source.headers.filter("closed OR blocks > 0").isEmpty()
        ):
            raise FileNotFoundError(
                f"there is no XML file of the register in {self.source}"
            )
        run_concurrently(
            spark,
            lambda: quarantine(source.rejected, f"{self.output}/quarantine"),
            lambda: check_source_files(source.headers, self.allow_cut_off),
        )
        return source

    def _store_lookups(
        self, spark: SparkSession, prepared: PreparedInputs | None, folder: str
    ) -> Lookups:
        if not prepared:
            return build_lookup_tables(spark, self.lookups, folder, self.settings)
        return (
            store_lookups(spark, prepared.lookups, folder)
            if self.keep_work
            else prepared.lookups
        )

    def _require_schema(self, lines: DataFrame) -> None:
        path = f"{self.output}/schema_breaches"
        violated_rule = XmlSchema(lines.sparkSession, self.xsd).fault(col("line"))
        # explode blocks predicate pushdown, which would evaluate the rendering expression many times.
        validated = lines.withColumn("rule", explode(array(violated_rule)))
        if violation := write_table(validated.dropna(subset="rule"), path).first():
            raise SchemaValidationError(
                f"{violation.rule} in {violation.line[:200]}; all breaches are in {path}"
            )

    def _retire_dropped(self, spark: SparkSession) -> None:
        table_paths = self.tables | {
            f"lookups/{name}": path for name, path in self.lookup_tables.items()
        }
        dropped = [
            name
            for name in table_paths
            if not (self.keep_audit if name in AUDIT_DATASETS else self.keep_work)
        ]
        for name in dropped:
            mark_stale(spark, table_paths[name])
        if dropped:
            log.info(
                "dropped, and marked outdated where an earlier run left them: %s",
                ", ".join(dropped),
            )

    def _write_work_datasets(self, register: NormalizedRegister) -> None:
        if self.keep_work:
            write_datasets(
                register.operations,
                f"{self.output}/datasets",
                self.settings.institution,
                WORK_DATASETS,
            )

    def _write_evidence(self, df: DataFrame, name: str) -> DataFrame:
        return write_dataset(
            df, f"{self._place(df.sparkSession, self.keep_audit)}/datasets", name
        )

    def _place(self, spark: SparkSession, keep: bool) -> str:
        """Return the output folder if ``keep`` is set, else a scratch folder, so the output never needs cleanup."""
        return self.output if keep else new_scratch_folder(spark, "unkept")
