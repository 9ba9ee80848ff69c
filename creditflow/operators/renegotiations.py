"""Derive active agreements from the raw dump of the renegotiation control table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from creditflow.functions.amounts import AMOUNT_TYPE, number, coalesce_zero
from creditflow.functions.dates import dump_date, month_text
from creditflow.functions.text import contract_key, is_true, zero_pad_keep_first
from creditflow.operators.ordering import get_top_n_per_group
from creditflow.settings import RenegotiationPolicy

NEW_CONTRACT_LENGTH = 15

# Break ties between versions updated on the same day, so deduplication never depends on row order.
_TIE_BREAKERS = ("num_contr", "val_tot_reneg", "ind_docto", "dat_procm")


def parse_dump(dump: DataFrame, policy: RenegotiationPolicy) -> DataFrame:
    """Add ``contract``, ``new_contract``, ``updated`` and ``active`` to every row of the dump."""
    parsed = dump.withColumns(
        {
            "contract": contract_key("num_oper"),
            "new_contract": zero_pad_keep_first("num_contr", NEW_CONTRACT_LENGTH),
            "updated": dump_date("hor_atulz"),
        }
    )
    is_agreed = number(col("ind_reneg")) > 1
    matches_organisation = number(col("num_orgnz")) == policy.organisation
    is_recent = col("updated") > lit(policy.as_of - timedelta(days=policy.window_days))
    return parsed.withColumn(
        "active", is_true(is_agreed & matches_organisation & is_recent)
    )


def filter_active_versions(dump: DataFrame, policy: RenegotiationPolicy) -> DataFrame:
    """Return the active rows with a non-null contract. A contract may have several versions."""
    return parse_dump(dump, policy).filter(col("active") & col("contract").isNotNull())


def active_agreements(dump: DataFrame, policy: RenegotiationPolicy) -> DataFrame:
    """Return the most recently updated active agreement for each contract."""
    order = [desc("updated"), *map(asc_nulls_last, _TIE_BREAKERS)]
    return get_top_n_per_group(
        filter_active_versions(dump, policy), ["contract"], order, 1, "place"
    ).select(
        "contract",
        col("ind_docto").alias("client_cd"),
        "updated",
        month_text(dump_date("dat_procm")).alias("agreement_month"),
        "new_contract",
        coalesce_zero(number(col("val_tot_reneg"), AMOUNT_TYPE)).alias("amount"),
    )


def compute_dump_statistics(dump: DataFrame, policy: RenegotiationPolicy) -> DataFrame:
    """Return one row of counts for detecting when a date format or column name change leaves no agreements."""
    counts = {
        "raw_rows": F.count("*"),
        "active_rows": count_if("active"),
        "unparsed_dates": count_if(col("updated").isNull()),
        "active_contracts": count_distinct(when(col("active"), col("contract"))),
    }
    return parse_dump(dump, policy).agg(
        *(count.alias(name) for name, count in counts.items())
    )
