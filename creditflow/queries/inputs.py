"""Load archive tables and prepare them as job inputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from creditflow.operators.accounts import decode_accounts
from creditflow.operators.flatten import flatten_operations
from creditflow.operators.lookups import (
    Lookups,
    build_blocked_pairs,
    derive_lookups,
    runoff_accounts,
)
from creditflow.operators.matching import assign_route, drop_blocked
from creditflow.operators.monthly import distinct_values
from creditflow.operators.renegotiations import active_agreements
from creditflow.plans.delivery import DeliveryJob
from creditflow.plans.lookup_tables import build_lookup_tables
from creditflow.plans.restore import restore_source_files
from creditflow.quality.schema_validation import load_bundled_xsd
from creditflow.settings import RenegotiationPolicy, Settings
from creditflow.sinks.delivery_folder import DeliveryFolder
from creditflow.sources.archive import Archive
from creditflow.sources.lookup_files import LookupFiles
from creditflow.sources.register import parse_files, parse_headers
from creditflow.storage import job_folder, new_scratch_folder

# Queries run as of the snapshot date of the archived renegotiation dump.
SETTINGS = Settings(renegotiation=RenegotiationPolicy(as_of=date(2026, 6, 15)))

LOOKUP_SOURCES = {
    "accounts": "account_lines",
    "reneg": "reneg_dump",
    "runoff": "runoff_list",
    "blocked": "blocked_list",
    "substitution": "id_substitutions",
    "exclusion": "id_exclusions",
}


class QueryInputs(Archive):
    """Archive reader that also provides the derived DataFrames shared across queries."""

    def operations(self, *, evenly: bool = False) -> DataFrame:
        """Return the flattened staged operations. ``file_name`` is null because their source files no longer exist."""
        staged = self.read_evenly("credit_ops") if evenly else self.read("credit_ops")
        lineage = {"source_id": col("op_id"), "file_name": lit(None).cast("string")}
        return flatten_operations(staged.withColumns(lineage))

    def reported_operations(self) -> DataFrame:
        """Return the flattened operations with blocked ones removed and routes assigned."""
        return assign_route(
            drop_blocked(self.operations(), self.blocked()), self.runoff()
        )

    def business_dates(self) -> list[str]:
        return distinct_values(self.read("credit_ops"), "dt_data")

    def account_records(self) -> DataFrame:
        return decode_accounts(self.read("account_lines"), SETTINGS.accounts)

    def runoff(self) -> DataFrame:
        return runoff_accounts(self.account_records(), self.read("runoff_list"))

    def blocked(self) -> DataFrame:
        return build_blocked_pairs(
            self.account_records(), self.read("blocked_list"), SETTINGS.accounts
        )

    def agreements(self) -> DataFrame:
        return active_agreements(self.read("reneg_dump"), SETTINGS.renegotiation)

    def lookups(self) -> Lookups:
        return derive_lookups(
            {name: self.read(table) for name, table in LOOKUP_SOURCES.items()}, SETTINGS
        )

    def lookup_files(self) -> LookupFiles:
        paths = {name: self.path(table) for name, table in LOOKUP_SOURCES.items()}
        return LookupFiles(paths, formats=dict.fromkeys(paths, "parquet"))

    def stored_lookups(self, files: LookupFiles | None = None) -> Lookups:
        lookups_dir = new_scratch_folder(self.spark, "lookups")
        return build_lookup_tables(
            self.spark, files or self.lookup_files(), lookups_dir, SETTINGS
        )

    def blocks(self) -> DataFrame:
        """Return the raw client blocks, evenly partitioned for parsing."""
        return self.read_evenly("register_blocks")

    def headers(self) -> DataFrame:
        return parse_headers(self.read("register_files"))

    def xsd(self) -> str:
        """Return the latest XSD version, falling back to the bundled schema if the archive has none."""
        latest_schema = self.read("register_schemas").orderBy(desc("schema_id")).first()
        return latest_schema.xsd_text if latest_schema else load_bundled_xsd()

    def source_files(self) -> tuple[str, DataFrame]:
        """Restore the source XML files to a scratch folder and return its path and the original file names."""
        source_dir = new_scratch_folder(self.spark, "source")
        return source_dir, restore_source_files(
            self.read("register_files"), self.read("register_blocks"), source_dir
        )

    def monthly_job(self, output_dir: str) -> DeliveryJob:
        """Build the monthly job on the restored source files, which exist only until the current scratch scope exits."""
        parse_source = partial(parse_files, self.spark, *self.source_files())
        return DeliveryJob(
            parse_source, self.lookup_files(), output_dir, SETTINGS, allow_empty=True
        )

    def deliver_documents(
        self, routes: Sequence[str]
    ) -> tuple[DeliveryFolder, list[str]]:
        """Run the monthly job through document delivery for ``routes`` and return the delivery folder and dates."""
        with job_folder(self.spark, "output") as output_dir:
            job = self.monthly_job(output_dir)
            register = job.normalize(self.spark)
            job.deliver_documents(register, routes)
        return job.folder, register.dates()
