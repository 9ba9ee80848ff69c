"""Validate delivered documents against an XML schema using the validator in Spark's XML reader.

A document, or even a client block, is too large for one task, so documents are split into *units* before every
operation, client tag and root end tag. Each unit is validated as a standalone element and must be followed by an
allowed successor. This is equivalent to validating the whole document if the schema declares the root, client and
operation globally, allows the first two any number of children, and has no constraints that span operations.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    from_xml,
    get,
    inline,
    lit,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from creditflow.layout import CLIENT, HEADER, OPERATION
from creditflow.operators.ordering import add_running_aggregates
from creditflow.operators.parsing import ATTRIBUTES_PATTERN, XML_MISC_PATTERN
from creditflow.storage import FileStore, new_scratch_folder

_ROOT = HEADER.tag
_CLIENT = CLIENT.tag
_OPERATION = OPERATION.tag
_ROOT_END = f"/{_ROOT}"
_CLIENT_END = f"/{_CLIENT}"
_NOTHING = "the end"

# Allowed transitions between unit kinds. A self-closing tag is treated as its end tag.
_ALLOWED_SUCCESSORS = {
    _ROOT: (_CLIENT, _ROOT_END),
    _CLIENT: (_OPERATION, _CLIENT_END),
    _OPERATION: (_OPERATION, _CLIENT_END),
    _CLIENT_END: (_CLIENT, _ROOT_END),
    _ROOT_END: (_NOTHING,),
}
_UNIT_START_PATTERN = rf"<({_OPERATION}|/?{_CLIENT}|{_ROOT_END})(?![^\s/>])"
_COMMENT_WITH_TAGS_PATTERN = (
    r"<!--(?=[^>]*<)(?:(?!--)[^\x00-\x08\x0B\x0C\x0E-\x1F])*+-->"
)
_PERMISSIVE_XSD = "<schema xmlns='http://www.w3.org/2001/XMLSchema'>{}</schema>".format(
    "".join(f"<element name='{tag}'/>" for tag in (_ROOT, _CLIENT, _OPERATION))
)


class SchemaValidationError(Exception):
    """Raised when a document fails schema validation."""


class XmlSchema:
    """An XML Schema 1.0 definition, written to scratch storage so that executors can load it."""

    def __init__(self, spark: SparkSession, xsd: str):
        folder = new_scratch_folder(spark, "xsd")
        self._given = f"{folder}/given.xsd"
        self._lenient = f"{folder}/lenient.xsd"
        # Strip the XML declaration because the text is stored as UTF-8 regardless of the declared encoding.
        without_declaration = (
            xsd.partition("?>")[2] if xsd.lstrip("\ufeff").startswith("<?xml ") else xsd
        )
        FileStore(spark, folder).create(self._given, without_declaration.encode())
        FileStore(spark, folder).create(self._lenient, _PERMISSIVE_XSD.encode())

    def fault(self, unit: Column) -> Column:
        """Classify a unit's text as ``malformed``, ``invalid_attributes`` or ``invalid_content``; null if valid."""
        kind = _get_unit_kind(unit)
        is_end = kind.startswith("/")
        is_open = (kind != _OPERATION) & ~_is_self_closing(unit)
        element = when(is_open, concat(unit, lit("</"), kind, lit(">"))).otherwise(unit)
        with_start_tag = concat(lit("<"), ltrim(kind, lit("/")), lit(">"), unit)
        start_tag = concat(
            regexp_extract(
                unit, rf"\A{XML_MISC_PATTERN}(<\w++{ATTRIBUTES_PATTERN})", 1
            ),
            lit("/>"),
        )
        # Reject DOCTYPE declarations before validation, as they could make the validator fetch external files (XXE).
        return (
            when(unit.contains("<!DOCTYPE"), "malformed")
            .when(
                is_end,
                when(~_conforms_to_xsd(with_start_tag, self._lenient), "malformed"),
            )
            .when(_conforms_to_xsd(element, self._given), None)
            .when(~_conforms_to_xsd(element, self._lenient), "malformed")
            .when(_conforms_to_xsd(start_tag, self._given), "invalid_content")
            .otherwise("invalid_attributes")
        )


def load_bundled_xsd() -> str:
    """Load this library's unofficial XSD for the layout, for use when the regulator's schema is unavailable."""
    return (files(__package__) / "register.xsd").read_text("utf-8")


def schema_breaches(lines: DataFrame, schema: XmlSchema) -> DataFrame:
    """Return one row per schema violation: ``doc_name``, the unit's first ``line_id``, ``rule`` and ``item``.

    Tags may span or share lines. A multiline comment must not contain a tag that starts a unit.
    """
    text, kind = col("text"), col("kind")
    effective_kind = when(
        (kind != _OPERATION) & _is_self_closing(text), concat(lit("/"), kind)
    ).otherwise(kind)
    transition = concat_ws(
        " after ", coalesce("successor", lit(_NOTHING)), effective_kind
    )
    allowed = [
        f"{later} after {earlier}"
        for earlier, successors in _ALLOWED_SUCCESSORS.items()
        for later in successors
    ]
    order_rule = when(col("successor").isNull(), "unfinished_document").otherwise(
        "misplaced_tag"
    )
    checks = array(
        struct(schema.fault(text).alias("rule"), kind.alias("item")),
        struct(
            when(~transition.isin(allowed), order_rule).alias("rule"),
            transition.alias("item"),
        ),
    )
    results = (
        _split_into_units(lines)
        .withColumn("kind", _get_unit_kind(text))
        .select("doc_name", "line_id", inline(checks))
    )
    return results.dropna(subset="rule")


def summarize_schema_violations(violations: DataFrame) -> DataFrame:
    """Group violations by document and cause, since one producer defect usually repeats across many lines."""
    return violations.groupBy("doc_name", "rule", "item").agg(
        count("*").alias("breaches"), F.min("line_id").alias("first_line_id")
    )


def build_schema_results(lines: DataFrame, violations: DataFrame) -> DataFrame:
    """Return each document's line count, violation count, first violation and ``valid`` flag."""
    violation_summary = violations.groupBy("doc_name").agg(
        count("*").alias("breaches"),
        F.min(struct("line_id", "rule", "item")).alias("first"),
    )
    documents = lines.groupBy("doc_name").agg(count("*").alias("line_count"))
    return documents.join(violation_summary, "doc_name", "left").select(
        "doc_name",
        "line_count",
        coalesce("breaches", lit(0)).alias("breaches"),
        *(
            col(f"first.{name}").alias(f"first_{name}")
            for name in ("line_id", "rule", "item")
        ),
        col("first").isNull().alias("valid"),
    )


def require_valid(results: DataFrame) -> None:
    """Raise ``SchemaValidationError`` if any document is invalid."""
    if invalid_doc := results.filter(~col("valid")).orderBy("doc_name").first():
        raise SchemaValidationError(
            f"{invalid_doc.doc_name} has {invalid_doc.breaches} schema breaches; "
            f"the first is on line {invalid_doc.first_line_id}: {invalid_doc.first_rule} ({invalid_doc.first_item})"
        )


def _split_into_units(lines: DataFrame) -> DataFrame:
    """Split documents into units, returning each unit's ``text``, first ``line_id`` and ``successor`` kind.

    Each line is split into fragments: the first continues a unit from an earlier line, and the rest each start one.
    """
    cleaned_text = concat(
        lit("\n"), regexp_replace("line_text", _COMMENT_WITH_TAGS_PATTERN, "<!---->")
    )
    split_df = lines.select(
        "doc_name",
        "line_id",
        split(cleaned_text, f"(?={_UNIT_START_PATTERN})").alias("pieces"),
    )
    position = col("place")
    last_position = size("pieces") - 1
    last_start = when(
        last_position > 0, struct("line_id", last_position.alias("place"))
    )
    fragments = transform(
        "pieces",
        lambda fragment, i: struct(fragment, _get_unit_kind(get("pieces", i + 1))),
    )
    exploded_df = add_running_aggregates(
        split_df,
        ["doc_name"],
        "line_id",
        {"open": (F.max, last_start)},
        include_own=False,
    ).select(
        "doc_name",
        "line_id",
        "open",
        posexplode(
            fragments.cast("array<struct<text: string, successor: string>>")
        ).alias("place", "piece"),
    )
    unit_key = when(position > 0, struct("line_id", "place")).otherwise(col("open"))
    text = array_join(
        sort_array(collect_list(struct("line_id", "piece.text")))["text"], ""
    )
    return exploded_df.groupBy("doc_name", unit_key.alias("unit")).agg(
        F.min("line_id").alias("line_id"),
        regexp_replace(text, r"\A\n\uFEFF?", "").alias("text"),
        F.max("piece.successor").alias("successor"),
    )


def _get_unit_kind(unit: Column) -> Column:
    """Return the unit's leading boundary tag. Only a document's first unit has none, and it defaults to the root."""
    tag = regexp_extract(unit, rf"\A\s*+{_UNIT_START_PATTERN}", 1)
    return when(tag == "", _ROOT).otherwise(tag)


def _is_self_closing(unit: Column) -> Column:
    return unit.rlike(rf"\A{XML_MISC_PATTERN}<\w++{ATTRIBUTES_PATTERN}/>")


def _conforms_to_xsd(element: Column, xsd_path: str) -> Column:
    options = {
        "rowValidationXSDPath": xsd_path,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "#rejected",
    }
    return from_xml(element, "`#unused` string, `#rejected` string", options)[
        "#rejected"
    ].isNull()
