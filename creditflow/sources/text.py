"""Read text files in parallel splits, with source file metadata and optional record numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from creditflow.operators.ordering import add_row_numbers_from_slices

Paths = str | Sequence[str]


def read_records(spark: SparkSession, paths: Paths, **options: str) -> DataFrame:
    """Read each record under ``paths`` as ``line_text``, with its file, split offset and ``ordinal`` sort key.

    ``options`` are passed to Spark's text reader; set ``lineSep`` to use a custom record delimiter.
    """
    reader = spark.read.options(recursiveFileLookup=True, **options)
    return reader.text(paths if isinstance(paths, str) else list(paths)).select(
        _url_decode("_metadata.file_path").alias("file_path"),
        _url_decode("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("ordinal"),
        col("value").alias("line_text"),
    )


def number_records(
    records: DataFrame, file_key_columns: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Add ``line_id``, the 1-based record number within each file, to the unfiltered output of ``read_records``."""
    numbered = add_row_numbers_from_slices(
        records, file_key_columns, "split_start", "ordinal"
    )
    return numbered.withColumnRenamed("row_no", "line_id").drop("group_size")


def _url_decode(column: str) -> Column:
    return url_decode(replace(col(column), lit("+"), lit("%2B")))
