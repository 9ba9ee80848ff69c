"""Shared definition and runner for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the stored result.

    Progress is checkpointed in ``folder``. On restart, Spark retries the unfinished batch with the same batch ID,
    and ``store`` idempotently overwrites its output for that ID, so no rows are lost or duplicated.
    Jobs that reject rows expose them through ``read_rejected``.
    """

    rows: DataFrame
    store: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    folder: str
    output_mode: str = "append"
    read_rejected: Callable[[], DataFrame] | None = None

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the streaming query, triggering one micro-batch per ``interval``."""
        return self._writer().trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self.store
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress")
