"""Audits of how flattening, aggregation and XML serialization affect operation values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zip_with,
)

from creditflow.functions.amounts import amount, readable_amount, total
from creditflow.functions.text import is_blank
from creditflow.layout import (
    BUCKET_CODES,
    BUCKET_COLUMNS,
    COLLATERAL,
    INFO,
    OPERATION,
    STAGE,
    VALUE_COLUMNS,
    Element,
)
from creditflow.operators.fragments import with_operation_xml, get_output_columns
from creditflow.operators.parsing import parse_xml


def unpivot_maturity_buckets(operations: DataFrame) -> DataFrame:
    """Return one row per operation and non-null maturity bucket, tagged with its source layout."""
    unpivoted = operations.select(
        "op_id",
        array(*(col(f"venc.{name}").isNotNull() for name in BUCKET_COLUMNS)).alias(
            "current_layout"
        ),
        posexplode(array(*BUCKET_COLUMNS)).alias("place", "raw_text"),
    )
    return unpivoted.filter(col("raw_text").isNotNull()).select(
        "op_id",
        get(lit(list(BUCKET_CODES)), "place").alias("bucket"),
        when(get("current_layout", "place"), "venc").otherwise("inf").alias("origin"),
        "raw_text",
        amount(col("raw_text")).alias("amount"),
    )


def count_unparseable_amounts(operations: DataFrame) -> DataFrame:
    """Count unparseable amounts, which sums treat as zero, per date and value column."""
    unpivoted = operations.select(
        "dt_data", posexplode(array(*VALUE_COLUMNS)).alias("place", "text")
    )
    text = col("text")
    is_unparseable = col("value").isNull()
    partial_stats = (
        unpivoted.filter(~is_blank(text))
        .withColumn("value", readable_amount(text))
        # Group by the rare unparseable strings first to avoid string buffers in the large aggregation.
        .groupBy("dt_data", "place", when(is_unparseable, text).alias("bad_text"))
        .agg(
            count("*").alias("texts"),
            count_if(~is_unparseable & text.contains(",")).alias("commas"),
            F.sum("value").alias("value"),
        )
    )
    return partial_stats.groupBy(
        "dt_data", get(lit(list(VALUE_COLUMNS)), "place").alias("field")
    ).agg(
        F.sum("texts").alias("present"),
        F.sum(when(col("bad_text").isNotNull(), col("texts")).otherwise(0)).alias(
            "unreadable"
        ),
        F.sum("commas").alias("comma_decimals"),
        total("value").alias("total"),
        F.min("bad_text").alias("example"),
    )


def count_flattening_losses(operations: DataFrame) -> DataFrame:
    """Count dropped child elements and delivered ones that mix several source elements, per date and kind."""

    def build_metrics(element: Element, source_column: str) -> Column:
        elements = array_compact(source_column)
        has_elements = array_size(elements) > 0
        delivered = struct(
            *(
                col(name).alias(field)
                for name, field in zip(element.columns, element.fields)
            )
        )
        is_mixed = (
            lit(False)
            if element == STAGE
            else has_elements & ~array_contains(elements, delivered)
        )
        return struct(
            lit(element.field).alias("kind"),
            count_if(has_elements).alias("operations"),
            coalesce(F.sum(array_size(elements)), lit(0)).alias("elements"),
            count_if(is_mixed).alias("mixed"),
        )

    metrics = array(
        build_metrics(INFO, "inf"),
        build_metrics(COLLATERAL, "gar"),
        build_metrics(STAGE, "cont.estagio"),
    )
    dropped_count = col("elements") - col("operations")
    return (
        operations.groupBy("dt_data")
        .agg(metrics.alias("kinds"))
        .select("dt_data", inline("kinds"))
        .select(
            "dt_data",
            "kind",
            "operations",
            "elements",
            dropped_count.alias("dropped"),
            "mixed",
        )
    )


def check_xml_roundtrip(operations: DataFrame) -> DataFrame:
    """Serialize each operation to XML, parse it back, and count the parsed and changed attributes."""
    columns = [
        name
        for element in OPERATION.walk()
        for name in get_output_columns(element).values()
    ]
    serialized = with_operation_xml(operations).select(
        "op_id", "op_xml", array(*columns).alias("written")
    )
    parsed_values = array(*_get_parsed_values(OPERATION, col("op")))
    parsed = parse_xml(serialized, "op_xml", OPERATION, "op").withColumn(
        "read", parsed_values
    )
    is_parseable = col("op").isNotNull()
    mismatches = zip_with(
        "read", "written", lambda actual, expected: when(actual != expected, True)
    )
    return parsed.select(
        "op_id",
        is_parseable.alias("readable"),
        "op.ipoc",
        "op.contrt",
        get("op.inf.ident", 0).alias("info_ident"),
        get("op.gar.ident", 0).alias("gar_ident"),
        when(is_parseable, array_size(array_compact("read"))).alias("attributes"),
        when(is_parseable, array_size(array_compact(mismatches))).alias("changed"),
    )


def _get_parsed_values(element: Element, parsed: Column) -> list[Column]:
    """Return the parsed value of every output attribute, in serialization order."""
    values = [
        parsed[name.removeprefix(element.prefix)]
        for name in get_output_columns(element).values()
    ]
    for child in element.children:
        values += _get_parsed_values(
            child, get(parsed[child.field], 0) if child.repeats else parsed[child.field]
        )
    return values
