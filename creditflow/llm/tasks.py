"""Helpers for passing rows to executor-side code in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
)

from creditflow.llm.arrays import batch_by_weight, find_runs
from creditflow.storage import job_folder

BATCH_BYTES = 2**19
ROW_OVERHEAD_BYTES = 32


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and malformed UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(col("doc_id").cast("long"), sanitize_text())


def estimate_row_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def map_text(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to batches of about ``BATCH_BYTES`` of whole texts. It must return one value per text."""

    @arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in batch_by_weight(
                    estimate_row_bytes(texts), BATCH_BYTES
                )
            ]
        )

    return apply_in_batches(text)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    estimate_bytes: Callable[[pa.Table], np.ndarray],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete groups, sorted by the numeric, non-null ``keys``.

    Unlike ``applyInArrow``, this batches many small groups into one call. The caller must bound each group's size.
    """

    def apply_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*buffered, batch])
            starts, ends = find_runs(*(table[key].to_numpy() for key in keys))
            *complete_slices, last_slice = batch_by_weight(
                np.add.reduceat(estimate_bytes(table), starts), batch_bytes
            )
            for group_slice in complete_slices:
                yield from func(
                    table[starts[group_slice.start] : ends[group_slice.stop - 1]]
                ).to_batches()
            buffered = table[starts[last_slice.start] :].to_batches()
        if buffered:
            yield from func(pa.Table.from_batches(buffered)).to_batches()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_in_batches, schema)
    )


def replicate_to_tiles(df: DataFrame, num_partners: Column) -> DataFrame:
    """Replicate each row to the tiles (``low``, ``high``) pairing its ``block`` with blocks [0, ``num_partners``)."""
    paired = df.withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
    tile_columns = {
        "low": least("block", "partner"),
        "high": greatest("block", "partner"),
    }
    return paired.withColumns(tile_columns).drop("partner")


def materialize_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` in the shared folder and clean up its intermediate tables."""
    with job_folder(spark, label) as folder:
        result_df = compute()
        result_df.write.mode("append").parquet(folder)
    return spark.read.schema(result_df.schema).parquet(folder)
