"""Reference register parser for validating Spark's results, using Python's XML parser on one block at a time."""

from __future__ import annotations

import re
from functools import cache
from xml.etree.ElementTree import Element as Node
from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from creditflow.layout import CLIENT, HEADER, Element
from creditflow.sources.archive import SCHEMAS, STAGED_OPERATION
from tests.support import read_table_rows


def parse(text: str, tag: str = "Cli") -> Node | None:
    """Return the root node if ``text`` is exactly one well-formed ``tag`` element, otherwise None."""
    stripped = text.strip(" \t\r\n")
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    try:
        parser.Parse(stripped, True)
    except expat.ExpatError:
        return None
    root = builder.close()
    return (
        root
        if root.tag == tag
        and stripped.startswith(f"<{tag}")
        and not stripped.endswith(("-->", "?>"))
        else None
    )


def to_staged_dict(node: Node, element: Element) -> dict:
    values = {
        field: node.get(name) for name, field in zip(element.attributes, element.fields)
    }
    for child in element.children:
        records = [
            to_staged_dict(child_node, child)
            for child_node in node
            if child_node.tag == child.tag
        ]
        values[child.field] = records if child.repeats else (records or [None])[-1]
    return values


def header(file: dict) -> dict:
    tag_match = re.search(
        r"""<Doc3040(?:[^>"']|"[^"]*"|'[^']*')*>""",
        re.sub("<!--.*?-->", "", file["prolog"]),
    )
    node = parse(tag_match[0] + "</Doc3040>", "Doc3040") if tag_match else None
    values = to_staged_dict(Node("none") if node is None else node, HEADER)
    date_match = re.search("[0-9]{8}", file["file_name"])
    date = (
        date_match[0]
        if date_match
        else (values["dtbase"] or "").strip(" ") or "UNKNOWN"
    )
    return {
        "file_id": file["file_id"],
        "file_name": file["file_name"],
        "dt_data": date,
        **values,
    }


def operations(block: dict) -> list[dict]:
    node = parse(block["block_text"])
    if node is None:
        return []
    client = {**block, **to_staged_dict(node, CLIENT)}
    return [
        {**client, "op_pos": op_pos, **operation}
        for op_pos, operation in enumerate(client["ops"])
    ] or [client]


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the archive tables, ``parsed_headers`` and ``parsed_operations``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    header_schema = pa.schema(
        {
            "file_id": "int64",
            **dict.fromkeys(("file_name", "dt_data", *HEADER.fields), "string"),
        }
    )
    headers = [header(file) for file in read_table_rows(data_dir, "register_files")]
    connection.from_arrow(pa.Table.from_pylist(headers, header_schema)).create(
        "parsed_headers"
    )
    row_schema = pa.schema(
        [
            ("block_id", "int64"),
            ("file_id", "int64"),
            *to_arrow_schema(STAGED_OPERATION),
        ]
    )
    rows = [
        row
        for block in read_table_rows(data_dir, "register_blocks")
        for row in operations(block)
    ]
    connection.from_arrow(pa.Table.from_pylist(rows, row_schema)).create(
        "parsed_operations"
    )
    return connection
