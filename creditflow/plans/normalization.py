"""The job that parses the source once and writes the normalized operations that all outputs derive from."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, trim, when
from pyspark.sql.types import StructType

from creditflow.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE, parse_count
from creditflow.layout import AMOUNT_COLUMNS, FLAT_COLUMNS, HEADER, RUNOFF, RUNON
from creditflow.operators.accounts import normalize_account_key
from creditflow.operators.documents import headers_by_date
from creditflow.operators.flatten import FLAT_ROW_COLUMNS, with_amounts
from creditflow.operators.lookups import Lookups
from creditflow.operators.matching import enrich_with_lookups
from creditflow.operators.rules import apply_rules
from creditflow.settings import Settings
from creditflow.sinks.run_log import log_summary
from creditflow.sinks.tables import (
    is_current,
    read_table,
    list_partition_dates,
    write_table,
)
from creditflow.sources.register import ParsedSource

log = logging.getLogger(__name__)

NORMALIZED_TYPES = {
    "dt_data": "string",
    "file_name": "string",
    "source_id": "bigint",
    "op_pos": "int",
    **dict.fromkeys(
        (*FLAT_COLUMNS, "account", "contract", "cd_1", "cpf", "route"), "string"
    ),
    **dict.fromkeys(
        ("excluded", "renegotiated", "written_off", "source_0316"), "boolean"
    ),
    **dict.fromkeys(("client_cd", "agreement_month", "new_contract"), "string"),
    **dict.fromkeys(("amount", *AMOUNT_COLUMNS), AMOUNT_TYPE),
    "balance": TOTAL_TYPE,
}
_HEADER_TYPES = dict.fromkeys(("dt_data", *HEADER.columns), "string")


class TruncatedSourceError(Exception):
    """Raised when a source file is truncated and would produce an incomplete delivery."""


@dataclass(frozen=True)
class NormalizedRegister:
    """The stored normalized operations and one source header per business date."""

    operations: DataFrame
    headers: DataFrame

    def dates(self) -> list[str]:
        return sorted(row.dt_data for row in self.headers.select("dt_data").collect())


def apply_lookups_and_rules(
    operations: DataFrame, lookups: Lookups, settings: Settings
) -> DataFrame:
    """Apply all lookups and rules to flattened operations, flagging ``blocked`` rows without dropping them."""
    df = operations.selectExpr("dt_data", "file_name", "source_id", *FLAT_ROW_COLUMNS)
    df = df.withColumn(
        "account", normalize_account_key(col("account"), settings.accounts)
    )
    return apply_rules(enrich_with_lookups(df, lookups), settings.renegotiation)


def select_normalized_rows(enriched: DataFrame) -> DataFrame:
    """Filter out blocked operations and select the ``NORMALIZED_TYPES`` columns."""
    return with_amounts(enriched.filter(~col("blocked"))).selectExpr(*NORMALIZED_TYPES)


def write_normalized(
    source: ParsedSource, lookups: Lookups, settings: Settings, path: str
) -> NormalizedRegister:
    """Overwrite the normalized table at ``path`` and log the match count of each lookup and rule.

    The headers are written last, to a hidden folder inside the table. Overwriting the table also deletes
    them, so they act as a commit marker: if present, both are complete and come from the same run.
    """
    observation = Observation()
    enriched = apply_lookups_and_rules(source.operations, lookups, settings).observe(
        observation, *_build_match_counts()
    )
    # The write already sorts by date. Sorting by route as well enables data skipping when reading a single route.
    operations = write_table(
        select_normalized_rows(enriched).sortWithinPartitions("dt_data", "route"), path
    )
    log.info("matches: %s", observation.get)
    dates = list_partition_dates(operations.sparkSession, path)
    headers = write_table(
        headers_by_date(source.headers, dates), _get_headers_path(path), partitions=()
    )
    return NormalizedRegister(operations, headers)


def read_normalized(spark: SparkSession, path: str) -> NormalizedRegister | None:
    """Read the register an earlier run wrote to ``path``, or return ``None`` if it is incomplete or stale."""
    if not (is_current(spark, path) and is_current(spark, _get_headers_path(path))):
        return None
    operations = read_table(spark, path, _build_schema(NORMALIZED_TYPES))
    return NormalizedRegister(
        operations,
        read_table(spark, _get_headers_path(path), _build_schema(_HEADER_TYPES)),
    )


def check_source_files(headers: DataFrame, allow_truncated: bool) -> None:
    """Raise if a file is missing its root end tag, unless ``allow_truncated``. Client count mismatches only warn."""

    def summarize_files(condition: Column) -> Column:
        return struct(count_if(condition), F.min(when(condition, col("file_name"))))

    has_count_mismatch = parse_count(trim("totalcli")) != col("blocks")
    truncated, mismatched = headers.agg(
        summarize_files(~col("closed")), summarize_files(has_count_mismatch)
    ).first()
    if mismatched[0]:
        log.warning(
            "%d source files, such as %s, hold another number of clients than their TotalCli",
            *mismatched,
        )
    if truncated[0]:
        message = (
            "{} source files, such as {}, are cut off before their end tag".format(
                *truncated
            )
        )
        if not allow_truncated:
            raise TruncatedSourceError(message)
        log.warning(message)


def quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table at ``path`` with the malformed blocks, and warn if there are any."""
    observation = Observation()
    quarantined = write_table(
        rejected.observe(observation, F.count("*").alias("blocks")), path, partitions=()
    )
    if count := observation.get["blocks"]:
        log.warning("%d malformed client blocks were set aside in %s", count, path)
    return quarantined


def report_matches(enriched: DataFrame) -> DataFrame:
    """Log and return the number of operations matched by each lookup and rule, per date."""
    return log_summary(
        log, "matches", enriched.groupBy("dt_data").agg(*_build_match_counts())
    )


def _build_match_counts() -> list[Column]:
    conditions = {
        "runon": col("route") == RUNON,
        "runoff": col("route") == RUNOFF,
        "renegotiated": col("renegotiated"),
        "null_ids": col("renegotiated") & col("ipoc").isNull(),
        "written_off": col("written_off"),
        "excluded": col("excluded"),
    }
    return [
        F.count("*").alias("operations"),
        count_if("blocked").alias("removed"),
        *(
            count_if(~col("blocked") & condition).alias(name)
            for name, condition in conditions.items()
        ),
    ]


def _get_headers_path(path: str) -> str:
    return f"{path}/_source/headers"


def _build_schema(column_types: dict[str, str]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
    )
