"""Read delivered files back so that quality checks measure the actual output rather than the intended output."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    inline,
    instr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from creditflow.functions.amounts import TOTAL_TYPE
from creditflow.functions.markup import extract_attribute_value
from creditflow.layout import CLIENT, HEADER, OPERATION, ROUTES, VALUE_COLUMNS, Element
from creditflow.operators.documents import AUDIT, FIELD_SEPARATOR, REPORT_PREFIX
from creditflow.operators.ordering import add_running_aggregates
from creditflow.operators.parsing import parse_xml
from creditflow.operators.totals import POPULATIONS
from creditflow.sinks.delivery_folder import DeliveryFolder
from creditflow.sources.text import number_records


def read_delivered_lines(
    spark: SparkSession, folder: DeliveryFolder, dates: Collection[str]
) -> DataFrame:
    """Read single-file or multipart documents as numbered lines, naming each document by route and date."""
    lines = number_records(folder.read(spark, dates, ROUTES), ["dt_data", "content"])
    doc_name = concat_ws(" ", "content", "dt_data")
    return lines.select(
        "line_id",
        doc_name.alias("doc_name"),
        col("content").alias("route"),
        "dt_data",
        "line_text",
    )


def read_operations(
    spark: SparkSession,
    folder: DeliveryFolder,
    dates: Collection[str],
    routes: Collection[str] = ROUTES,
) -> DataFrame:
    """Read each delivered operation's ``op_xml``, with its ``cli_tag`` and position ``seq`` in the client block."""
    document_keys = ["dt_data", "route"]
    fragments = number_records(
        _read_operation_fragments(spark, folder, dates, routes).drop("line_text"),
        document_keys,
    )
    is_operation = col("op_xml").isNotNull()
    # A part file can end between a client's start tag and its first operation, which is then in the next fragment.
    first_operation_id = when(is_operation, col("line_id")).otherwise(
        col("line_id") + 1
    )
    block_start = when(
        col("cli_tag").isNotNull(), struct(first_operation_id.alias("first"), "cli_tag")
    )
    seq = col("line_id") - col("block.first") + 1
    with_block = add_running_aggregates(
        fragments, document_keys, "line_id", {"block": (F.max, block_start)}
    )
    return with_block.filter(is_operation).select(
        *document_keys, "block.cli_tag", seq.alias("seq"), "op_xml"
    )


def compute_document_metrics(
    spark: SparkSession, folder: DeliveryFolder, dates: Collection[str]
) -> DataFrame:
    """Compute per-document client counts (declared and actual), operation count and length, and an end-tag check."""
    text = col("line_text")
    declared_clients = when(
        text.startswith("<?xml"),
        extract_attribute_value(text, "TotalCli").try_cast("bigint"),
    )
    return (
        _read_operation_fragments(spark, folder, dates, ROUTES)
        .groupBy("dt_data", "route")
        .agg(
            F.max(declared_clients).alias("total_cli"),
            count("cli_tag").alias("clients"),
            count("op_xml").alias("operations"),
            coalesce(F.sum(length("op_xml")), lit(0)).alias("op_chars"),
            bool_or(text.endswith(HEADER.end_tag + "\n")).alias("closed"),
        )
    )


def count_audit_lines(
    spark: SparkSession, folder: DeliveryFolder, dates: Collection[str]
) -> DataFrame:
    """Count the lines in each date's audit file, excluding the header."""
    lines = folder.read(spark, dates, [AUDIT])
    return lines.groupBy("dt_data").agg((count("*") - 1).alias("audit_lines"))


def read_audits(
    spark: SparkSession, folder: DeliveryFolder, dates: Collection[str]
) -> DataFrame:
    """Read every line of the delivered audit files, with its ``dt_data`` and an ``is_header`` flag."""
    lines = number_records(folder.read(spark, dates, [AUDIT]), ["dt_data"])
    return lines.select(
        "dt_data", (col("line_id") == 1).alias("is_header"), "line_text"
    )


def read_reports(
    spark: SparkSession, folder: DeliveryFolder, dates: Collection[str]
) -> DataFrame:
    """Parse the delivered modality reports into rows, with ``dt_data`` and ``dataset`` columns."""
    # A quoted modality may contain line breaks, so each report (one row per modality) is read as a single record.
    reports = folder.read(
        spark,
        dates,
        [REPORT_PREFIX + population for population in POPULATIONS],
        "\uffff",
    )
    row_pattern = (
        rf'((?:"[^"]*+")++|[^{FIELD_SEPARATOR}\n]*+){FIELD_SEPARATOR}([^\n]*+)\n'
    )
    names, values = (
        regexp_extract_all("line_text", lit(row_pattern), group) for group in (1, 2)
    )
    rows = reports.select(
        "dt_data", "content", inline(arrays_zip(names, values)).alias("name", "values")
    )
    unquoted_name = replace(regexp_replace("name", r'\A"|"\z', ""), lit('""'), lit('"'))
    return (
        rows.filter(col("values") != FIELD_SEPARATOR.join(VALUE_COLUMNS))
        .withColumn(
            "sums", split("values", FIELD_SEPARATOR).cast(f"array<{TOTAL_TYPE}>")
        )
        .select(
            "dt_data",
            substring_index("content", REPORT_PREFIX, -1).alias("dataset"),
            when(col("name") != "", unquoted_name).alias("modalidade"),
            *(
                get("sums", index).alias(name)
                for index, name in enumerate(VALUE_COLUMNS)
            ),
        )
    )


def parse_operations(
    spark: SparkSession, folder: DeliveryFolder, dates: Collection[str], layout: Element
) -> DataFrame:
    """Parse the XML of every delivered operation on both routes, returning ``dt_data`` and the ``op`` struct."""
    xml_df = (
        _read_operation_fragments(spark, folder, dates, ROUTES)
        .select("dt_data", "op_xml")
        .dropna(subset="op_xml")
    )
    return parse_xml(xml_df, "op_xml", layout, "op").drop("op_xml")


def _read_operation_fragments(
    spark: SparkSession,
    folder: DeliveryFolder,
    dates: Collection[str],
    routes: Collection[str],
) -> DataFrame:
    """Read documents split on the operation end tag, so record size does not grow with a client's operation count.

    Values never contain an unescaped angle bracket, so a substring search for tags is exact.
    """
    fragments = folder.read(spark, dates, routes, OPERATION.end_tag).withColumnRenamed(
        "content", "route"
    )

    def slice_from_tag(element: Element) -> Column:
        position = instr("line_text", f"<{element.tag}")
        return when(position > 0, substr("line_text", position))

    return fragments.withColumns(
        {
            "cli_tag": concat(
                substring_index(slice_from_tag(CLIENT), ">", 1), lit(">")
            ),
            "op_xml": concat(slice_from_tag(OPERATION), lit(OPERATION.end_tag)),
        }
    )
