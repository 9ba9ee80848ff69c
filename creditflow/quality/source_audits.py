"""Audits of the source XML: incomplete files, schema drift and elements the fixed layout drops."""

from __future__ import annotations

import logging
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    count_if,
    flatten,
    inline,
    lit,
    pandas_udf,
    struct,
    transform,
    trim,
    when,
)

from creditflow.functions.amounts import amount, parse_count
from creditflow.layout import ACCOUNTING, CLIENT, LOSS, OPERATION, STAGE, Element
from creditflow.operators.flatten import explode_operations
from creditflow.operators.parsing import matches_layout, mark_well_formed, parse_blocks
from creditflow.storage import materialize

log = logging.getLogger(__name__)


def detect_schema_drift(blocks: DataFrame) -> DataFrame:
    """Count unknown elements and attributes in well-formed blocks per file and parent, and warn if any exist.

    ``from_xml`` cannot report fields missing from its schema, so a pandas UDF finds them. A JVM-side regex
    first filters out blocks that match the layout, so only the remaining blocks reach Python.
    """
    candidate_blocks = blocks.where(~matches_layout(col("block_text"), CLIENT))
    unknown_items = (
        mark_well_formed(candidate_blocks)
        .where("well_formed")
        .select("file_id", "block_id", inline(_find_unknown_items(col("block_text"))))
    )
    report = materialize(
        unknown_items.groupBy("file_id", "parent", "kind", "item_name").agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("blocks"),
            F.min("block_id").alias("first_block_id"),
        ),
        "drift",
    )
    if example := report.first():
        log.warning(
            "the source has content outside the layout, such as %s in %s",
            example.item_name,
            example.parent,
        )
    return report


def count_source_blocks(headers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count total and malformed blocks per source file and check them against the header's client count."""
    block_counts = (
        mark_well_formed(blocks)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("blocks"),
            count_if(~col("well_formed")).alias("malformed"),
        )
    )
    declared_count = parse_count(trim("totalcli"))
    files = headers.select(
        "file_id", "file_name", "dt_data", declared_count.alias("declared_clients")
    )
    is_complete = col("declared_clients").eqNullSafe(col("blocks")) & (
        col("malformed") == 0
    )
    return (
        files.join(block_counts, "file_id", "left")
        .fillna(0, ["blocks", "malformed"])
        .withColumn("complete", is_complete)
    )


def explode_stages_and_losses(blocks: DataFrame) -> DataFrame:
    """Return one row per stage allocation or loss element, indexed from 0 within its operation and kind."""
    accounting = replace(
        ACCOUNTING, attributes=(), children=(STAGE, LOSS), repeats=True
    )
    operation = replace(OPERATION, attributes=("Contrt",), children=(accounting,))
    clients = parse_blocks(
        blocks, replace(CLIENT, attributes=(), children=(operation,))
    )

    def index_children(element: Element) -> Column:
        reason_field, detail_field = element.fields
        return transform(
            flatten(array_compact(f"cont.{element.field}")),
            lambda child, index: struct(
                lit(element.tag).alias("kind"),
                index.alias("child_pos"),
                child[reason_field].alias("reason"),
                child[detail_field].alias("detail"),
            ),
        )

    children = explode_operations(clients.select("block_id", "client")).select(
        "block_id",
        "op_pos",
        "contrt",
        inline(concat(index_children(STAGE), index_children(LOSS))),
    )
    return children.select(
        "block_id",
        "op_pos",
        "kind",
        "child_pos",
        "contrt",
        "reason",
        when(col("kind") == STAGE.tag, col("detail")).alias("allocated"),
        when(col("kind") == LOSS.tag, amount(col("detail"))).alias("loss"),
    )


def _find_unknown_items(block_text: Column) -> Column:
    """List a block's elements and attributes that are not in the layout, skipping the contents of unknown elements."""
    known_attributes = {
        element.tag: set(element.attributes) for element in CLIENT.walk()
    }
    known_children = {
        element.tag: {child.tag for child in element.children}
        for element in CLIENT.walk()
    }

    def scan_block(text: str) -> list[dict]:
        counts: Counter[tuple[str, str, str]] = Counter()
        tag_stack: list[str | None] = []

        def handle_start_element(tag: str, attributes: dict[str, str]) -> None:
            is_known = not tag_stack or (
                tag_stack[-1] is not None and tag in known_children[tag_stack[-1]]
            )
            if is_known:
                counts.update(
                    (tag, "attribute", name)
                    for name in attributes.keys() - known_attributes[tag]
                )
            elif tag_stack[-1] is not None:
                counts[tag_stack[-1], "element", tag] += 1
            tag_stack.append(tag if is_known else None)

        parser = expat.ParserCreate()
        parser.StartElementHandler, parser.EndElementHandler = (
            handle_start_element,
            lambda _: tag_stack.pop(),
        )
        # The JVM parser already accepted this block, but expat is stricter about uncommon characters in names.
        with suppress(expat.ExpatError):
            parser.Parse(text, True)
        return [
            {"parent": parent, "kind": kind, "item_name": name, "occurrences": count}
            for (parent, kind, name), count in counts.items()
        ]

    @pandas_udf(
        "array<struct<parent: string, kind: string, item_name: string, occurrences: bigint>>"
    )
    def scan_blocks_udf(texts: pd.Series) -> pd.Series:
        return texts.map(scan_block)

    return scan_blocks_udf(block_text)
