"""Restore archived files so that a month can be reprocessed from its original inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    lit,
    lpad,
    regexp_replace,
)

from creditflow.layout import HEADER
from creditflow.operators.joins import join_lookup
from creditflow.sinks.text_files import write_files


def restore_source_files(files: DataFrame, blocks: DataFrame, folder: str) -> DataFrame:
    """Rebuild each source file from its prolog, its ordered blocks and the root end tag.

    Archived names can be arbitrary text, so output names are derived from the file id and sort in id order.
    Returns the mapping from ``stored_name`` to ``file_name``.
    """
    sortable_id = lpad(F.hex(col("file_id").bitwiseXOR(-(2**63))), 16, "0")
    named_files = files.withColumn("stored_name", concat(sortable_id, lit(".xml")))
    body_lines = join_lookup(
        blocks, named_files.select("file_id", "stored_name"), ["file_id"], "inner"
    ).select(
        "stored_name",
        lit(1).alias("section"),
        "block_id",
        col("block_text").alias("line"),
    )
    header_footer_map = create_map(lit(0), col("prolog"), lit(2), lit(HEADER.end_tag))
    header_footer_lines = named_files.select(
        "stored_name", explode(header_footer_map).alias("section", "line")
    )
    lines = body_lines.unionByName(header_footer_lines, allowMissingColumns=True)
    write_files(lines, folder, ["stored_name"], ["section", "block_id"], _relative_path)
    return named_files.select("stored_name", "file_name")


def restore_extract(lines: DataFrame, folder: str) -> None:
    """Write the extract as text, replacing embedded line breaks with tabs, which parse the same in every field."""
    lines.select(regexp_replace("line_text", r"[\r\n]", "\t")).write.mode(
        "append"
    ).text(folder)


def restore_lookup_files(lines: DataFrame, folder: str) -> None:
    """Write the lines of each lookup file in order, to ``<lookup name>/<file name>``."""
    output_lines = lines.withColumnRenamed("line_text", "line")
    write_files(
        output_lines, folder, ["lookup_name", "file_name"], ["line_id"], _relative_path
    )


def _relative_path(*names: str) -> str:
    """Join untrusted path segments, rejecting any that allow path traversal or that Spark treats as hidden."""
    if any(not name or "/" in name or name.startswith((".", "_")) for name in names):
        raise ValueError(f"cannot restore an archived file under the names {names}")
    return "/".join(names)
