"""Parse XML with Spark's ``from_xml``, adding the strict validation that regulatory data requires.

On its own, ``from_xml`` accepts any root name, ignores content after the root and matches names
case-insensitively. All three are handled here with native expressions, so parsing stays in the JVM.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_xml,
    get,
    inline,
    is_valid_utf8,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from creditflow.layout import CLIENT, ELEMENTS, Element

QUOTED_VALUE_PATTERN = r"""(?:"[^"<]*+"|'[^'<]*+')"""
COMMENT_PATTERN = r"(?s:<!--(?:(?!-->).)*+-->)"
PROCESSING_INSTRUCTION_PATTERN = r"(?s:<\?(?:(?!\?>).)*+\?>)"
# Whitespace, comments and processing instructions allowed between elements.
XML_MISC_PATTERN = (
    rf"(?:[ \t\r\n]++|{COMMENT_PATTERN}|{PROCESSING_INSTRUCTION_PATTERN})*+"
)
# The rest of a start tag after its name, up to its closing bracket or slash.
ATTRIBUTES_PATTERN = rf"""(?=[\s/>])(?:[^<>"'/]++|{QUOTED_VALUE_PATTERN})*+"""

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_WRAPPER_TAG = "creditflow.envelope"
_CORRUPT_RECORD_COLUMN = "#corrupt"
_XML_OPTIONS = {
    "attributePrefix": "@",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_xml(
    df: DataFrame, text_col: str, element: Element, output_col: str
) -> DataFrame:
    """Parse ``text_col`` into a staged struct, or null unless the text is exactly one well-formed ``element``.

    ``element`` may be a pruned copy of a layout element, since fewer attributes make parsing faster.
    """
    text = col(text_col)
    validated_xml = (
        when(_has_invalid_characters(text), None)
        .when(matches_layout(text, ELEMENTS[element.tag]), text)
        .when(
            text.rlike(_build_single_element_pattern(element.tag)),
            _mask_case_variants(text, element),
        )
    )
    schema = (
        StructType()
        .add(element.tag, ArrayType(_build_xml_schema(element)))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    wrapped_xml = concat(
        lit(f"<{_WRAPPER_TAG}>"), validated_xml, lit(f"</{_WRAPPER_TAG}>")
    )
    # The generator blocks predicate pushdown, which would parse the XML again for filters on the result.
    parsed = df.select(
        "*",
        inline(array(from_xml(wrapped_xml, schema, _XML_OPTIONS))).alias(
            "_all", "_bad"
        ),
    )
    single_element = when(
        col("_bad").isNull() & (array_size("_all") == 1), get("_all", 0)
    )
    return parsed.withColumn(
        output_col, single_element.cast(element.struct_type())
    ).drop("_all", "_bad")


def parse_blocks(blocks: DataFrame, element: Element = CLIENT) -> DataFrame:
    """Parse ``block_text`` into a ``client`` struct, which is null for malformed blocks."""
    return parse_xml(blocks, "block_text", element, "client")


def mark_well_formed(blocks: DataFrame) -> DataFrame:
    """Add the ``well_formed`` flag using a minimal schema, which is much cheaper than extracting all values."""
    parsed = parse_blocks(blocks, replace(CLIENT, attributes=("Cd",), children=()))
    return parsed.withColumn("well_formed", col("client").isNotNull()).drop("client")


def matches_layout(text: Column, element: Element) -> Column:
    """Check that tags, attributes and nesting match the layout. This does not guarantee well-formed XML."""
    return text.rlike(
        rf"\A{_WHITESPACE_PATTERN}{_build_layout_pattern(element)}{_WHITESPACE_PATTERN}\z"
    )


def _has_invalid_characters(text: Column) -> Column:
    """Check for invalid UTF-8, U+FFFE and U+FFFF, which XML forbids but the parser accepts."""
    return (
        ~is_valid_utf8(text) | text.contains(chr(0xFFFE)) | text.contains(chr(0xFFFF))
    )


def _build_layout_pattern(element: Element) -> str:
    attributes = rf"(?:\s++(?:{'|'.join(element.attributes)})={QUOTED_VALUE_PATTERN})*+"
    children = "|".join(_build_layout_pattern(child) for child in element.children)
    content = rf"(?:(?:{children})\s*+)*+" if children else ""
    return rf"<{element.tag}{attributes}\s*+(?:/>|>\s*+{content}{element.end_tag})"


def _build_single_element_pattern(tag: str) -> str:
    """Build a regex for text that starts and ends as a ``tag`` element. Parsing the wrapped XML checks the rest."""
    return rf"\A{_WHITESPACE_PATTERN}<{tag}{ATTRIBUTES_PATTERN}(?:/>|>(?s:.*)</{tag}\s*+>){_WHITESPACE_PATTERN}\z"


def _mask_case_variants(text: Column, element: Element) -> Column:
    """Append ``.unknown`` to names that differ from a layout name only in case. Attribute values are skipped."""
    names = {name for node in element.walk() for name in (node.tag, *node.attributes)}
    name = rf"(?:{'|'.join(sorted(names))})(?=[\s=/>])"
    variant = rf"[ \t\r\n</](?=\w)(?!{name})(?i:{name})"
    return regexp_replace(
        text,
        rf"(?s)\G((?:\w++|=\s*+{QUOTED_VALUE_PATTERN}|(?!{variant}).)*+{variant})",
        "$1.unknown",
    )


def _build_xml_schema(element: Element) -> StructType:
    """Build the element's schema with the field names ``from_xml`` expects, in the staged struct's field order."""
    schema = StructType(
        [StructField(f"@{name}", StringType()) for name in element.attributes]
    )
    for child in element.children:
        schema.add(
            child.tag,
            (
                ArrayType(_build_xml_schema(child))
                if child.repeats
                else _build_xml_schema(child)
            ),
        )
    return schema
