"""Read the register's source data: large nested XML files, or the same files archived as blocks in tables.

Spark's XML data source assigns a whole file to one task. This module reads each file as text, split at the
start of every client block, so a single uncompressed file of any size is parsed across all executors.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    is_valid_utf8,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    struct,
    substr,
    when,
    zeroifnull,
)

from creditflow.functions.dates import derive_business_date
from creditflow.layout import CLIENT, COLLATERAL, HEADER, INFO, OPERATION, Element
from creditflow.operators.flatten import (
    FLAT_ROW_COLUMNS,
    explode_operations,
    flatten_operations,
)
from creditflow.operators.joins import join_lookup
from creditflow.operators.parsing import (
    ATTRIBUTES_PATTERN,
    COMMENT_PATTERN,
    XML_MISC_PATTERN,
    PROCESSING_INSTRUCTION_PATTERN,
    mark_well_formed,
    parse_blocks,
    parse_xml,
)
from creditflow.sources.text import Paths, read_records
from creditflow.storage import FileStore, escape_glob, materialize

log = logging.getLogger(__name__)

BLOCK_START = f"<{CLIENT.tag}"

_XML_FILE_NAME = re.compile(r"\.xml(\.gz|\.bz2)?\Z", re.IGNORECASE)
_CDATA = r"(?s:<!\[CDATA\[.*?\]\]>)"
_CLIENT_END = rf"/{CLIENT.tag}\s*+>"
_CLIENT_CONTENT = rf"(?:[^<]++|{COMMENT_PATTERN}|{_CDATA}|{PROCESSING_INSTRUCTION_PATTERN}|<(?!{_CLIENT_END}))*+"
_CLIENT = rf"{ATTRIBUTES_PATTERN}(?:/>|>{_CLIENT_CONTENT}<{_CLIENT_END})(?:[ \t\r]++|{COMMENT_PATTERN})*+(?:\n|\z)"
_PROLOG = rf"{XML_MISC_PATTERN}<{HEADER.tag}{ATTRIBUTES_PATTERN}/?>"
_WHOLE_BLOCK = rf"\A{BLOCK_START}(?:{_CLIENT}|{_PROLOG}){XML_MISC_PATTERN}"
_ROOT_END = rf"</{HEADER.tag}\s*+>{XML_MISC_PATTERN}\z"
_TRAILING_MISC = (
    rf"(?:(?:{COMMENT_PATTERN}|{PROCESSING_INSTRUCTION_PATTERN})(\s*+))++\z"
)
_CHUNK_COLUMNS = (
    "file_id",
    "file_name",
    "split_start",
    "source_id",
    "block_text",
    "stray_text",
    "closing",
)


@dataclass(frozen=True)
class ParsedSource:
    """Parse results: one header per file, the operations, and the malformed text with its rejection reason.

    Each header also has its file's block count (``blocks``) and whether it ends with the root end tag (``closed``).
    Operations are flattened rows with ``file_name``, ``dt_data`` and ``source_id``, which identifies their block.
    """

    headers: DataFrame
    operations: DataFrame
    rejected: DataFrame


def list_source_files(spark: SparkSession, source: Paths) -> list[str]:
    """List the files matching ``source``, regardless of extension, and the XML files in matching folders.

    Other files in those folders are skipped with a warning.
    """
    file_paths = []
    for pattern in [source] if isinstance(source, str) else source:
        store = FileStore(spark, pattern)
        for entry in store.matching(pattern):
            for file in store.files_below(entry):
                if file.name.startswith(("_", ".")):
                    log.warning(
                        "%s is skipped: Spark does not read names that start with _ or a dot",
                        file.path,
                    )
                elif entry.is_folder and not _XML_FILE_NAME.search(file.name):
                    log.warning(
                        "%s is skipped: it is not named like XML; give a pattern to include it",
                        file.path,
                    )
                else:
                    file_paths.append(file.path)
    return list(dict.fromkeys(file_paths))


def read_blocks(spark: SparkSession, source: Paths) -> DataFrame:
    """Read the XML files in ``source`` as chunks, split at the start of each client block.

    A chunk consists of ``block_text``, ``stray_text`` and ``closing``, in that order. The block ends with the line
    containing its end tag; extra text on that line makes it malformed, while text on later lines goes to
    ``stray_text``. ``closing`` is a root end tag at the end of the chunk. The first chunk of each file contains its
    prolog, which never parses as a client.
    """
    paths = [escape_glob(path) for path in list_source_files(spark, source)]
    records = read_records(spark, paths, lineSep=BLOCK_START)
    chunks = records.withColumn("piece", concat(lit(BLOCK_START), "line_text"))
    return (
        _split_chunks(chunks)
        .withColumnsRenamed({"file_path": "file_id", "ordinal": "source_id"})
        .select(*_CHUNK_COLUMNS)
    )


def scan_clients(
    spark: SparkSession, source: Paths, original_names: DataFrame | None = None
) -> DataFrame:
    """Return one row per well-formed client block, with its attributes and child element counts."""
    child_layouts = tuple(
        replace(child, attributes=("Tp",)) for child in (COLLATERAL, INFO)
    )
    pruned_layout = replace(
        CLIENT,
        children=(replace(OPERATION, attributes=("Mod",), children=child_layouts),),
    )

    def size_or_zero(values: Column) -> Column:
        return coalesce(array_size(values), lit(0))

    def count_children(field: str) -> Column:
        return coalesce(
            aggregate(
                "client.ops", lit(0), lambda acc, op: acc + size_or_zero(op[field])
            ),
            lit(0),
        )

    columns = {
        **{name: col(f"client.{name}") for name in CLIENT.fields},
        "operations": size_or_zero(col("client.ops")),
        "infos": count_children(INFO.field),
        "collaterals": count_children(COLLATERAL.field),
    }
    parsed = _materialize_parsed(
        read_blocks(spark, source),
        pruned_layout,
        lambda df: df.withColumns(columns),
        list(columns),
    )
    files = parsed.groupBy("file_id", "file_name").agg(
        _last_chunk()["source_id"].alias("last_id")
    )
    enriched = join_lookup(
        parsed.drop("file_name"),
        materialize(_restore_file_names(files, original_names), "files"),
        ["file_id"],
    )
    return enriched.where(_is_accepted()).select("file_name", *columns)


def parse_headers(files: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Extract the root attributes and business date from rows with ``file_id``, ``file_name`` and ``prolog``."""
    start_tag = regexp_substr(
        regexp_replace("prolog", COMMENT_PATTERN, ""),
        lit(rf"<{HEADER.tag}{ATTRIBUTES_PATTERN}(?=/?>)"),
    )
    parsed = parse_xml(
        files.withColumn("root_text", concat(start_tag, lit("/>"))),
        "root_text",
        HEADER,
        "root",
    )
    return parsed.select(
        "file_id",
        "file_name",
        derive_business_date("file_name", "root.dtbase").alias("dt_data"),
        "root.*",
        *extra_columns,
    )


def stage_blocks(blocks: DataFrame, layout: Element = CLIENT) -> DataFrame:
    """Parse well-formed blocks into staged operations, preserving the blocks' other columns."""
    return explode_operations(
        parse_blocks(blocks, layout).drop("block_text").where(col("client").isNotNull())
    )


def flatten_blocks(blocks: DataFrame) -> DataFrame:
    """Apply ``stage_blocks`` and add the flattened columns."""
    return flatten_operations(stage_blocks(blocks))


def find_malformed_blocks(blocks: DataFrame) -> DataFrame:
    """Return the blocks that are not exactly one well-formed client element, each with a ``reason``."""
    return with_rejection_reason(
        mark_well_formed(blocks).where(~col("well_formed")).drop("well_formed")
    )


def with_rejection_reason(rejected: DataFrame) -> DataFrame:
    """Add ``reason``: the parse error in ``block_text`` with its line and column, which ``from_xml`` does not expose."""
    default_reason = f"not exactly one {CLIENT.tag} element in valid UTF-8"

    def get_parse_error(xml_bytes: bytes) -> str:
        try:
            expat.ParserCreate("utf-8").Parse(xml_bytes, True)
        except expat.ExpatError as error:
            return str(error)
        return default_reason

    @pandas_udf("string")
    def get_parse_errors(texts: pd.Series) -> pd.Series:
        return texts.map(get_parse_error)

    return rejected.withColumn(
        "reason", get_parse_errors(col("block_text").cast("binary"))
    )


def parse_files(
    spark: SparkSession, source: Paths, original_names: DataFrame | None = None
) -> ParsedSource:
    """Read and parse XML files once into a scratch table, using each file's path as its ``file_id``.

    ``original_names`` maps each ``stored_name`` to its original ``file_name``.
    """

    def flatten_clients(clients: DataFrame) -> DataFrame:
        # Keep the raw text on a block's first row only; later rows use an empty string to mark it as non-null.
        text_columns = {
            name: when(col("op_pos") > 0, left(name, lit(0))).otherwise(col(name))
            for name in ("block_text", "stray_text")
        }
        return flatten_operations(explode_operations(clients).withColumns(text_columns))

    parsed = _materialize_parsed(
        read_blocks(spark, source), CLIENT, flatten_clients, FLAT_ROW_COLUMNS
    )
    chunks = parsed.where(zeroifnull("op_pos") == 0)
    first_chunk = F.min(struct("split_start", "source_id", "block_text"))
    is_empty_root = (count("*") == 1) & first_chunk["block_text"].rlike(
        rf"<{HEADER.tag}{ATTRIBUTES_PATTERN}/>"
    )
    files = chunks.groupBy("file_id", "file_name").agg(
        first_chunk["block_text"].alias("prolog"),
        first_chunk["source_id"].alias("first_id"),
        _last_chunk()["source_id"].alias("last_id"),
        (count("*") - 1).alias("blocks"),
        (_last_chunk()["closing"].isNotNull() | is_empty_root).alias("closed"),
    )
    extra_columns = ("first_id", "last_id", "blocks", "closed")
    headers = materialize(
        parse_headers(_restore_file_names(files, original_names), extra_columns),
        "headers",
    )

    def join_file_metadata(df: DataFrame) -> DataFrame:
        file_metadata = headers.select(
            "file_id", "file_name", "dt_data", "first_id", "last_id"
        )
        return join_lookup(df.drop("file_name"), file_metadata, ["file_id"])

    rejected_text = concat_ws(
        "",
        when(
            ~_is_accepted() & (col("source_id") != col("first_id")), col("block_text")
        ),
        "stray_text",
        when(col("source_id") != col("last_id"), col("closing")),
    )
    chunks_with_text = join_file_metadata(
        chunks.dropna(how="all", subset=["block_text", "stray_text", "closing"])
    )
    rejected = chunks_with_text.select(
        "file_name", rejected_text.alias("block_text")
    ).where(col("block_text") != "")
    operations = (
        join_file_metadata(parsed)
        .where(_is_accepted())
        .selectExpr("source_id", *FLAT_ROW_COLUMNS, "file_name", "dt_data")
    )
    return ParsedSource(
        headers.drop("first_id", "last_id"), operations, with_rejection_reason(rejected)
    )


def get_rejected_blocks(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the malformed archived blocks, with their file name where available."""
    rejected = join_lookup(find_malformed_blocks(blocks), files, ["file_id"])
    return rejected.select("block_id", "file_name", "block_text", "reason")


def with_file_metadata(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Replace ``file_id`` with the file's name and business date, dropping rows with no matching header."""
    return join_lookup(
        df, headers.select("file_id", "file_name", "dt_data"), ["file_id"], "inner"
    ).drop("file_id")


def _split_chunks(chunks: DataFrame) -> DataFrame:
    """Split the ``piece`` column into ``block_text`` (without trailing comments), ``stray_text`` and ``closing``."""
    chunk = col("piece")
    body = col("body")
    block = col("block")
    may_close_root = chunk.contains(f"</{HEADER.tag}")
    # Regex matching replaces invalid UTF-8 with U+FFFD. Keep the raw bytes of suspect blocks so invalid ones are rejected.
    block_text = (
        when(
            ~is_valid_utf8(chunk) & block.contains("\ufffd"), left(chunk, length(block))
        )
        .when(block.endswith(f"{CLIENT.end_tag}\n"), block)
        .otherwise(regexp_replace(block, _TRAILING_MISC, "$1"))
    )
    text_columns = {
        "block_text": block_text,
        "stray_text": when(
            octet_length(block) < octet_length(body), substr(body, length(block) + 1)
        ),
        "closing": when(may_close_root, regexp_substr(chunk, lit(_ROOT_END))),
    }
    without_root_end = when(
        may_close_root, regexp_replace(chunk, _ROOT_END, "")
    ).otherwise(make_valid_utf8(chunk))
    block_or_body = regexp_extract(body, rf"{_WHOLE_BLOCK}|(?s:.*+)", 0)
    return (
        chunks.withColumn("body", without_root_end)
        .withColumn("block", block_or_body)
        .withColumns(text_columns)
    )


def _materialize_parsed(
    chunks: DataFrame,
    layout: Element,
    transform: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    """Parse and materialize the chunks with the ``columns`` that ``transform`` derives from each ``client``.

    Raw text is retained only for blocks that may be rejected: malformed blocks, and blocks followed by a root
    end tag on the same line, which is valid only at the end of the file.
    """
    is_client = col("client").isNotNull()
    has_inline_root_end = col("closing").isNotNull() & ~col("block_text").rlike(
        r"\n[ \t]*+\z"
    )
    validation_columns = {
        "is_client": is_client,
        "block_text": when(~is_client | has_inline_root_end, col("block_text")),
    }
    transformed = transform(
        parse_blocks(chunks, layout).withColumns(validation_columns)
    )
    return materialize(
        transformed.selectExpr(*_CHUNK_COLUMNS, "is_client", *columns), "parsed"
    )


def _restore_file_names(
    files: DataFrame, original_names: DataFrame | None
) -> DataFrame:
    if original_names is None:
        return files
    return join_lookup(
        files.withColumnRenamed("file_name", "stored_name"),
        original_names,
        ["stored_name"],
    )


def _last_chunk() -> Column:
    return F.max(struct("split_start", "source_id", "closing"))


def _is_accepted() -> Column:
    return col("is_client") & (
        col("block_text").isNull() | (col("source_id") == col("last_id"))
    )
