"""Validation rules that a delivered document must pass before submission.

``extract_line_fields`` reduces each line to the fields used by the rules. Rules that depend on surrounding
lines expect those fields to be enriched by ``with_context``. Every rule returns the lines that violate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    left,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from creditflow.functions.amounts import (
    TOTAL_TYPE,
    sum_amounts,
    coalesce_zero,
    parse_count,
)
from creditflow.functions.codes import REPORTING_THRESHOLD, is_exit
from creditflow.functions.text import account_key, is_true
from creditflow.layout import HEADER, RUNOFF, RUNON
from creditflow.operators.accounts import normalize_account_key
from creditflow.operators.joins import join_lookup, flag_matches
from creditflow.quality import lines as L
from creditflow.settings import INSTITUTION_ID_LENGTH, AccountPolicy
from creditflow.storage import materialize

# Line kinds required by each rule. When a rule runs alone, other kinds can be filtered out early.
ID_PREFIX_KINDS = (L.ROOT, L.OPERATION_START)
CHILD_ORDER_KINDS = (L.OPERATION_START, *L.CHILD_KINDS)
MISSING_STAGE_KINDS = (
    L.OPERATION_START,
    L.OPERATION_END,
    L.ACCOUNTING_LINE,
    L.STAGE_LINE,
    L.INFO_LINE,
)
SMALL_CLIENT_KINDS = (L.CLIENT_START, L.CLIENT_END, L.MATURITY_LINE, L.INFO_LINE)
ACCOUNT_KINDS = (L.OPERATION_START,)

_CHILD_RANKS = {kind: rank for rank, kind in enumerate(L.CHILD_KINDS, start=1)}


def extract_line_fields(lines: DataFrame) -> DataFrame:
    """Extract the fields used by the validation rules from lines classified by ``with_kind``."""
    numeric_values = F.filter(
        L.extract_raw_bucket_values(), lambda text: text.rlike(r"\A[0-9.-]+\z")
    )
    allocation = concat(
        L.attribute(L.STAGE_LINE, "Motivo"), L.attribute(L.STAGE_LINE, "DtAlocacao")
    )
    fields = {
        "filled": col("content") != "",
        "ends_document": col("content").contains(HEADER.end_tag),
        "header_id": L.attribute(L.ROOT, "CNPJ"),
        "cd": L.attribute(L.CLIENT_START, "Cd"),
        "ipoc": L.attribute(L.OPERATION_START, "IPOC"),
        "contrt": L.attribute(L.OPERATION_START, "Contrt"),
        "modalidade": L.attribute(L.OPERATION_START, "Mod"),
        "child_rank": coalesce(
            *(when(L.is_kind(kind), rank) for kind, rank in _CHILD_RANKS.items())
        ),
        "states_stage": L.attribute(L.ACCOUNTING_LINE, "EstInstFin").isNotNull(),
        "allocates_stage": allocation.isNotNull(),
        "exits": is_exit(L.attribute(L.INFO_LINE, "Tp")),
        "due": sum_amounts(numeric_values),
    }
    return lines.withColumns(fields).select(
        "doc_name", "line_id", "route", "kind", *fields
    )


def with_context(line_fields: DataFrame) -> DataFrame:
    """Add per-document running aggregates to each line. Spark prunes the columns that a rule does not select."""
    return L.add_document_running_aggregates(
        line_fields,
        line_no=(F.sum, lit(1)),
        due_so_far=(F.sum, col("due")),
        cli_line_id=L.last_matching_line(L.is_kind(L.CLIENT_START)),
        client=L.last_matching_line(L.is_kind(L.CLIENT_START), "cd"),
        op_line_id=L.last_matching_line(L.is_kind(L.OPERATION_START)),
        operation=L.last_matching_line(L.is_kind(L.OPERATION_START), "contrt"),
        last_stage=L.last_matching_line(col("states_stage")),
        last_allocation=L.last_matching_line(col("allocates_stage")),
        last_exit=L.last_matching_line(col("exits")),
        **{
            f"last_rank_{rank}": L.last_matching_line(col("child_rank") == rank)
            for rank in _CHILD_RANKS.values()
        },
    )


def find_id_prefix_mismatches(line_fields: DataFrame) -> DataFrame:
    """Return operations whose id prefix differs from the institution id in the document header."""
    header_groups = line_fields.filter(col("header_id").isNotNull()).groupBy("doc_name")
    headers = materialize(
        header_groups.agg(F.min(struct("line_id", "header_id")).alias("header")),
        "header-ids",
    )
    is_mismatch = left("ipoc", lit(INSTITUTION_ID_LENGTH)) != col("header_id")
    return (
        join_lookup(
            line_fields.filter(length("ipoc") >= INSTITUTION_ID_LENGTH),
            headers,
            ["doc_name"],
            "inner",
        )
        .withColumn("header_id", col("header.header_id"))
        .filter((col("line_id") > col("header.line_id")) & is_mismatch)
    )


def find_out_of_order_children(context_df: DataFrame) -> DataFrame:
    """Return child elements that follow a sibling they should precede, with the running ``highest_rank``."""
    ranks = sorted(_CHILD_RANKS.values(), reverse=True)
    highest_rank = coalesce(
        *(
            when(_is_after_start("op_line_id", f"last_rank_{rank}"), rank)
            for rank in ranks
        )
    )
    return context_df.withColumn("highest_rank", highest_rank).filter(
        col("child_rank") < col("highest_rank")
    )


def missing_stages(context_df: DataFrame) -> DataFrame:
    """Return the end lines of operations that declare a stage but have neither a complete allocation nor an exit."""
    has_stage = _is_after_start("op_line_id", "last_stage")
    allocated_or_exited = _is_after_start(
        "op_line_id", "last_allocation"
    ) | _is_after_start("op_line_id", "last_exit")
    return context_df.filter(
        L.is_kind(L.OPERATION_END) & has_stage & ~allocated_or_exited
    )


def small_clients(context_df: DataFrame) -> DataFrame:
    """Return the end lines of client blocks with no exit and a ``total`` below the reporting threshold."""
    # Each window partition holds only a block's start line and its end lines (normally one).
    block_window = Window.partitionBy("doc_name", "cli_line_id")
    due_at_start = F.max(when(L.is_kind(L.CLIENT_START), col("due_so_far"))).over(
        block_window
    )
    end_total, start_total = (
        coalesce_zero(due, TOTAL_TYPE) for due in (col("due_so_far"), due_at_start)
    )
    return (
        context_df.filter(col("kind").isin(L.CLIENT_START, L.CLIENT_END))
        .withColumn("total", (end_total - start_total).cast(TOTAL_TYPE))
        .filter(
            L.is_kind(L.CLIENT_END)
            & ~_is_after_start("cli_line_id", "last_exit")
            & (col("total") < REPORTING_THRESHOLD)
        )
    )


def find_misrouted_operations(
    line_fields: DataFrame, runoff: DataFrame, policy: AccountPolicy = AccountPolicy()
) -> DataFrame:
    """Return misrouted operations based on the ``account`` values in ``runoff``, or no rows if ``runoff`` is empty."""
    flagged = flag_matches(
        _with_account(line_fields, policy),
        runoff.select("account").distinct(),
        ["account"],
        "runoff",
    )
    is_misrouted = col("route") == when(col("runoff"), RUNON).otherwise(RUNOFF)
    return flagged.filter(is_misrouted & lit(not runoff.isEmpty()))


def blocked_survivors(
    line_fields: DataFrame, records: DataFrame, policy: AccountPolicy = AccountPolicy()
) -> DataFrame:
    """Return operations that should have been excluded as blocked according to the extract's ``records``."""
    candidates = _with_account(
        line_fields.filter(col("modalidade") == policy.blocked_modality), policy
    )
    return join_lookup(
        candidates,
        records.filter("blocked").select("account").distinct(),
        ["account"],
        "left_semi",
    )


def validate_document_structure(lines: DataFrame) -> DataFrame:
    """Check each document's closing tags and declared client count. Expects lines classified by ``with_kind``."""
    content = col("content")
    counts = lines.groupBy("doc_name").agg(
        count_if(L.is_kind(L.CLIENT_START)).alias("clients"),
        count_if(L.is_kind(L.CLIENT_END)).alias("closed_clients"),
        max_by(content, when(content != "", col("line_id"))).alias("last_line"),
        min_by(
            L.attribute(L.ROOT, "TotalCli"), when(L.is_kind(L.ROOT), col("line_id"))
        ).alias("declared"),
    )
    declared_clients = parse_count("declared")
    return counts.select(
        "doc_name",
        "last_line",
        is_true(col("last_line").contains(HEADER.end_tag)).alias("closed"),
        "clients",
        (col("clients") - col("closed_clients")).alias("unclosed_clients"),
        declared_clients.alias("declared_clients"),
        declared_clients.eqNullSafe(col("clients")).alias("count_matches"),
    )


def _is_after_start(start_line_col: str, last_line_col: str) -> Column:
    """Check that ``last_line_col`` is non-null and follows the enclosing client or operation start, if there is one."""
    return coalesce(
        col(last_line_col) > col(start_line_col), col(last_line_col).isNotNull()
    )


def _with_account(line_fields: DataFrame, policy: AccountPolicy) -> DataFrame:
    account = normalize_account_key(account_key("contrt"), policy)
    return line_fields.filter(col("contrt").isNotNull()).withColumn("account", account)
