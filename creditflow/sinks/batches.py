"""An incremental table with exactly-once batch appends whose cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from creditflow.operators.joins import join_lookup
from creditflow.sinks.tables import create_empty_dataframe, read_table, write_table
from creditflow.storage import FileStore, escape_glob

COMPACTION_FAN_IN = 4
NUM_KEY_BUCKETS = 4096

_COMMIT_MARKER_PREFIX = "_BATCH-"


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table that stores batches, numbered from 0, as segments with tiered compaction.

    Every ``COMPACTION_FAN_IN`` segments at one level are compacted into one segment at the next, so write
    amplification is logarithmic. The digits of the batch count in base ``COMPACTION_FAN_IN`` identify the active
    segments. Each level rotates through ``2 * COMPACTION_FAN_IN`` directories, which bounds storage and gives readers
    ``COMPACTION_FAN_IN`` batches to finish before their files are overwritten. A batch is committed once its marker
    file exists, so an interrupted append leaves the previous state intact, and the latest batch can be replayed.

    Attributes:
        partitions: Partition columns of each segment.
        resolve: Merge function that reduces rows to their current state. It is applied on append, compaction and
            read, so merging incrementally must give the same result as merging all rows at once.
        key: Lookup key columns for ``matching``. Compacted segments are clustered by their hash.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Sequence[str] = ()
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df
    key: Sequence[str] = ()

    def batches(self) -> int:
        """Return the number of committed batches."""
        markers = FileStore(self.spark, self.path).matching(
            f"{escape_glob(self.path)}/level-0/*/{_COMMIT_MARKER_PREFIX}*"
        )
        return max(
            (
                int(marker.name.removeprefix(_COMMIT_MARKER_PREFIX)) + 1
                for marker in markers
            ),
            default=0,
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append the next batch or replay the latest one, and return the batch read back from storage."""
        num_committed = self.batches()
        batch_id = num_committed if batch_id is None else batch_id
        if batch_id not in (num_committed - 1, num_committed):
            raise ValueError(
                f"{self.path} has {num_committed} batches, so it cannot take batch {batch_id}"
            )
        written_df = self._write(df, 0, batch_id)
        level, segment_id = 0, batch_id
        while segment_id % COMPACTION_FAN_IN == COMPACTION_FAN_IN - 1:
            segments_df = self._read(
                [(level, segment_id - offset) for offset in range(COMPACTION_FAN_IN)]
            )
            level, segment_id = level + 1, segment_id // COMPACTION_FAN_IN
            self._write(segments_df, level, segment_id)
        FileStore(self.spark, self.path).create(
            f"{self._folder(0, batch_id)}/{_COMMIT_MARKER_PREFIX}{batch_id}"
        )
        return written_df.select(*self.schema.names)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the merged state of all batches, or only of those with an id less than ``before``."""
        return self.resolve(self._current(before).select(*self.schema.names)).select(
            *self.schema.names
        )

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` whose key is in ``keys_df``. Materialize ``keys_df`` so Spark knows its size.

        Only the hash buckets of the requested keys are read, and small key sets are broadcast to avoid a shuffle.
        """
        bucket_ids = ", ".join(
            str(row[0]) for row in keys_df.select(self._bucket()).distinct().collect()
        )
        candidates_df = (
            self._current(before)
            .filter(f"_bucket IN ({bucket_ids or 'NULL'})")
            .select(*self.schema.names)
        )
        return self.resolve(
            join_lookup(candidates_df, keys_df.select(*self.key), self.key, "left_semi")
        )

    def _current(self, before: int | None) -> DataFrame:
        segments, level, count = [], 0, self.batches() if before is None else before
        while count:
            segments += [
                (level, segment_id)
                for segment_id in range(count - count % COMPACTION_FAN_IN, count)
            ]
            level, count = level + 1, count // COMPACTION_FAN_IN
        return self._read(segments)

    def _read(self, segments: list[tuple[int, int]]) -> DataFrame:
        schema = (
            StructType([*self.schema, StructField("_bucket", IntegerType())])
            if self.key
            else self.schema
        )
        segment_dfs = [
            read_table(self.spark, self._folder(*segment), schema)
            for segment in segments
        ]
        return (
            reduce(DataFrame.union, segment_dfs)
            if segment_dfs
            else create_empty_dataframe(self.spark, schema)
        )

    def _write(self, df: DataFrame, level: int, segment_id: int) -> DataFrame:
        df = self.resolve(df.select(*self.schema.names)).select(*self.schema.names)
        if self.key:
            df = df.withColumn("_bucket", self._bucket())
        if level and self.key:
            df = df.repartitionByRange(
                *self.partitions, "_bucket", xxhash64(*self.schema.names)
            )
            df = df.sortWithinPartitions(*self.partitions, "_bucket")
        return write_table(df, self._folder(level, segment_id), self.partitions)

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.key), NUM_KEY_BUCKETS)

    def _folder(self, level: int, segment_id: int) -> str:
        return f"{self.path}/level-{level}/slot-{segment_id % (2 * COMPACTION_FAN_IN)}"
