"""Filter documents by an id list of any size, using a bitmap prefilter to avoid shuffling rows that cannot match.

The ids are hashed into a fixed-size bitmap, which is broadcast. A document whose bit is unset is not in the list, so
only the others need the exact join. The bitmap prunes most documents for up to about ten million ids and becomes less
selective beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from creditflow.operators.joins import join_lookup

_BITMAP_WORDS = 2**20


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, possibly with false positives."""
    return _probe_bitmap(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return exactly the rows of ``docs`` whose ``doc_id`` is not in ``ids``. Both inputs are read more than once."""
    false_positives = join_lookup(
        prefilter_by_ids(docs, ids), ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    return _probe_bitmap(docs, ids, "left_anti").union(false_positives)


def _probe_bitmap(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    word_idx, mask = _place(col("doc_id"))
    bitmap = ids.groupBy(word_idx.alias("word")).agg(bit_or(mask).alias("bits"))
    return docs.join(
        broadcast(bitmap),
        (word_idx == bitmap["word"]) & (mask.bitwiseAND(bitmap["bits"]) != 0),
        how,
    )


def _place(doc_id: Column) -> tuple[Column, Column]:
    """Return the index of an id's 64-bit word in the bitmap and its bit mask within that word."""
    id_hash = xxhash64(doc_id.cast("long"))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(id_hash, 58).cast("int")
    )
    return pmod(id_hash, _BITMAP_WORDS), mask
