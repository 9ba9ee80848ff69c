"""Logging of run summaries."""

from __future__ import annotations

from logging import INFO, Logger

from pyspark.sql import DataFrame


def log_summary(
    logger: Logger, title: str, summary: DataFrame, level: int = INFO
) -> DataFrame:
    """Collect and log a summary with at most one row per business date, and return the materialized result."""
    table = summary.toArrow()
    for row in table.to_pylist():
        logger.log(
            level,
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.items()),
        )
    return summary.sparkSession.createDataFrame(table, summary.schema)
