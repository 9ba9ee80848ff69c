"""Column expressions for rendering XML and extracting attribute values from XML lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    left,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
    zip_with,
)

# XML's predefined entities. The ampersand must come first to avoid double-escaping the others.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;"}
# Characters that are invalid in XML 1.0, even as character references.
_CONTROL_CHARS = "".join(
    rf"\x{code:02X}" for code in range(0x20) if chr(code) not in "\t\n\r"
)
_INVALID_XML_CHAR_PATTERN = rf"[{_CONTROL_CHARS}\uFFFE\uFFFF]"


def escaped(text: Column) -> Column:
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def only_xml_characters(text: Column) -> Column:
    """Return the text unchanged, failing the query on evaluation if it contains an invalid XML character."""
    excerpt = left(regexp_replace(text, _INVALID_XML_CHAR_PATTERN, "?"), lit(500))
    error_message = concat(
        lit("a character that XML forbids, shown as ?, is in: "), excerpt
    )
    # Java regex checks a class of plain ASCII characters in one step, but ranges and other characters sequentially.
    has_invalid_char = (
        text.rlike(f"[{_CONTROL_CHARS}]")
        | text.contains(chr(0xFFFE))
        | text.contains(chr(0xFFFF))
    )
    return when(has_invalid_char, raise_error(error_message)).otherwise(text)


def render_attributes(columns_by_attribute: Mapping[str, str]) -> Column:
    """Render `` Name="value"`` for each non-blank column, untrimmed. Return an empty string if all are blank.

    Few rows need escaping, so a single check across all values lets most rows skip five replacements per value.
    """

    def render_attribute(prefix: Column, value: Column) -> Column:
        return when(trim(value) != "", concat(prefix, value, lit('"')))

    prefixes = [lit(f' {name}="') for name in columns_by_attribute]
    values = [col(column) for column in columns_by_attribute.values()]
    escaped_attributes = zip_with(
        array(*prefixes), transform(array(*values), escaped), render_attribute
    )
    needs_escaping = concat_ws("", *values).rlike(f"[{''.join(_ENTITIES)}]")
    return when(needs_escaping, array_join(escaped_attributes, "")).otherwise(
        concat_ws("", *map(render_attribute, prefixes, values))
    )


def render_start_tag(tag: str, attributes: Column) -> Column:
    return concat(lit(f"<{tag}"), attributes, lit(">"))


def render_leaf_element(tag: str, attributes: Column) -> Column:
    return concat(lit(f"<{tag}"), attributes, lit("/>"))


def new_line(depth: int) -> Column:
    """Return a newline plus the indentation for an element ``depth`` levels below the client element."""
    return lit("\n" + " " * depth)


def extract_attribute_values(line: Column | str, name_pattern: str) -> Column:
    """Extract the raw values of all double-quoted attributes on a line whose names match ``name_pattern``."""
    return regexp_extract_all(line, lit(f' {name_pattern}="([^"]*)"'), 1)


def extract_attribute_value(line: Column | str, name: str) -> Column:
    """Extract an attribute's first raw value from a line, or null if absent. The line may be malformed XML."""
    return get(extract_attribute_values(line, name), 0)
