"""Line-based parsing of delivered documents, which also works on truncated or malformed XML.

A line's kind is determined by its prefix, ignoring leading whitespace. Each line belongs to the nearest
operation and client start lines at or before it in the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, ltrim, struct, when

from creditflow.functions.markup import (
    extract_attribute_value,
    extract_attribute_values,
)
from creditflow.layout import (
    ACCOUNTING,
    CLIENT,
    COLLATERAL,
    HEADER,
    INFO,
    MATURITY,
    OPERATION,
    STAGE,
)
from creditflow.operators.ordering import RunningAggregate, add_running_aggregates

ROOT = f"<{HEADER.tag}"
CLIENT_START = f"<{CLIENT.tag}"
CLIENT_END = CLIENT.end_tag
OPERATION_START = f"<{OPERATION.tag}"
OPERATION_END = OPERATION.end_tag
MATURITY_LINE = f"<{MATURITY.tag}"
COLLATERAL_LINE = f"<{COLLATERAL.tag}"
INFO_LINE = f"<{INFO.tag}"
ACCOUNTING_LINE = f"<{ACCOUNTING.tag}"
STAGE_LINE = f"<{STAGE.tag}"

CHILD_KINDS = (MATURITY_LINE, COLLATERAL_LINE, INFO_LINE, ACCOUNTING_LINE)
ALL_KINDS = (
    OPERATION_START,
    OPERATION_END,
    *CHILD_KINDS,
    STAGE_LINE,
    CLIENT_START,
    CLIENT_END,
    ROOT,
)

WHITESPACE = " \t\n\r\f\v"


def with_kind(lines: DataFrame) -> DataFrame:
    """Add ``content`` (``line_text`` without leading whitespace) and ``kind`` (null if unrecognized)."""
    stripped = lines.withColumn("content", ltrim("line_text", lit(WHITESPACE)))
    content = col("content")
    return stripped.withColumn(
        "kind", coalesce(*(when(content.startswith(kind), kind) for kind in ALL_KINDS))
    )


def filter_by_kind(lines: DataFrame, *kinds: str) -> DataFrame:
    """Filter lines to the given kinds and apply ``with_kind``."""
    return with_kind(
        lines.filter(col("line_text").rlike(rf"\A\s*+(?:{'|'.join(kinds)})"))
    )


def is_kind(kind: str) -> Column:
    return col("kind") == kind


def attribute(kind: str, name: str) -> Column:
    """Extract a raw attribute value from lines of the given kind; null on other lines."""
    return when(is_kind(kind), extract_attribute_value("line_text", name))


def extract_raw_bucket_values() -> Column:
    """Extract the raw bucket values from maturity lines; null on other lines."""
    return when(is_kind(MATURITY_LINE), extract_attribute_values("line_text", r"v\d+"))


def last_matching_line(
    condition: Column, *extra_columns: Column | str
) -> RunningAggregate:
    """Build an aggregate for ``add_document_running_aggregates`` that tracks the last line matching ``condition``.

    It yields that line's id, or a struct of its ``line_id`` and ``extra_columns`` if any are given.
    """
    return F.max, when(
        condition,
        struct("line_id", *extra_columns) if extra_columns else col("line_id"),
    )


def add_document_running_aggregates(
    lines: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each document's lines without processing a whole document in a single task."""
    return add_running_aggregates(lines, ["doc_name"], "line_id", aggregates)
