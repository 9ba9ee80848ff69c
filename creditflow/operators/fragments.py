"""Render flat operations, client tags and root tags as XML in the exact format the regulator accepts."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from creditflow.functions.markup import (
    render_attributes,
    render_leaf_element,
    new_line,
    render_start_tag,
)
from creditflow.layout import CLIENT, HEADER, OPERATION, Element

OPERATION_DEPTH = 1


def get_output_columns(element: Element) -> dict[str, str]:
    """Map each output XML attribute to its flat column name."""
    columns = dict(zip(element.attributes, element.columns))
    if element == OPERATION:
        # The current layout reports the gross value in the accounting element only.
        del columns["VlrContBr"]
    return columns


def with_operation_xml(flat_df: DataFrame) -> DataFrame:
    """Add ``op_xml``, the row rendered as an ``<Op>`` element without blank attributes or empty children."""
    attrs = {
        _attributes_column_name(element): _attributes(element)
        for element in OPERATION.walk()
    }
    return (
        flat_df.withColumns(attrs)
        .withColumn("op_xml", _render_element(OPERATION, OPERATION_DEPTH))
        .drop(*attrs)
    )


def render_client_tag() -> Column:
    """Render the start tag of the row's client block."""
    return render_start_tag(CLIENT.tag, _attributes(CLIENT))


def root_tag() -> Column:
    """Render the document's root start tag from the header columns."""
    return render_start_tag(HEADER.tag, _attributes(HEADER))


@cache
def _attributes(element: Element) -> Column:
    return render_attributes(get_output_columns(element))


def _attributes_column_name(element: Element) -> str:
    return f"_{element.field}_attributes"


def _has_content(*elements: Element) -> Column:
    return reduce(
        or_,
        (
            col(_attributes_column_name(node)) != ""
            for element in elements
            for node in element.walk()
        ),
    )


@cache
def _render_element(element: Element, depth: int) -> Column:
    """Render an element. Non-leaf elements always get an end tag, on its own line if any child is rendered."""
    attributes = col(_attributes_column_name(element))
    if not element.children:
        return render_leaf_element(element.tag, attributes)
    children = [
        when(
            _has_content(child),
            concat(new_line(depth + 1), _render_element(child, depth + 1)),
        )
        for child in element.children
    ]
    end_indent = when(_has_content(*element.children), new_line(depth))
    return concat_ws(
        "",
        render_start_tag(element.tag, attributes),
        *children,
        end_indent,
        lit(element.end_tag),
    )
