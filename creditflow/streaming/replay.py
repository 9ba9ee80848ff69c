"""Replay archived tables through a streaming job to rebuild its output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from creditflow.sinks.tables import write_table
from creditflow.storage import FileStore, new_scratch_folder
from creditflow.streaming.jobs import StreamJob

NUM_BATCHES = 3


class Replay:
    """Expose a table as a file ``stream``, hash-partitioned into batches by ``hash_columns``."""

    def __init__(self, df: DataFrame, *hash_columns: str):
        spark = df.sparkSession
        self._waiting = new_scratch_folder(spark, "waiting")
        self._inbox = new_scratch_folder(spark, "inbox")
        self._store = FileStore(spark, self._inbox)
        write_table(
            df.withColumn("batch", pmod(xxhash64(*hash_columns), NUM_BATCHES)),
            self._waiting,
            ["batch"],
        )
        self.stream = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(self._inbox)
        )

    def release(self, batch_index: int) -> None:
        """Move one batch into the stream's input folder."""
        if self._store.exists(pending_path := f"{self._waiting}/batch={batch_index}"):
            self._store.rename(pending_path, f"{self._inbox}/{batch_index}")


def run_replay(job: StreamJob, *replays: Replay) -> DataFrame:
    """Run ``job`` over all batches, restarting from its checkpoint for each, and return its result."""
    for batch_index in range(NUM_BATCHES):
        for replay in replays:
            replay.release(batch_index)
        job.catch_up()
    return job.read()
