"""Reader for the archive, a directory of Parquet tables holding the register's inputs and past deliveries.

Files are stored as one row per block or line, and staged operations as one row each. Schemas are explicit
so that reading a table does not trigger a schema inference job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from creditflow.layout import CLIENT, OPERATION
from creditflow.session import get_shuffle_partitions


def _build_schema(*fields: str | StructField) -> StructType:
    """Build a schema, treating plain names as string columns."""
    return StructType(
        [
            StructField(field, StringType()) if isinstance(field, str) else field
            for field in fields
        ]
    )


def _id_field(name: str) -> StructField:
    return StructField(name, LongType())


STAGED_OPERATION = _build_schema(
    StructField("op_pos", IntegerType()), *CLIENT.fields, *OPERATION.struct_type()
)

SCHEMAS = {
    "register_files": _build_schema(_id_field("file_id"), "file_name", "prolog"),
    "register_blocks": _build_schema(
        _id_field("block_id"), _id_field("file_id"), "block_text"
    ),
    "credit_ops": _build_schema(
        _id_field("op_id"),
        "dt_data",
        StructField("loaded_at", TimestampNTZType()),
        *STAGED_OPERATION,
    ),
    "account_lines": _build_schema(_id_field("line_id"), "file_name", "line_text"),
    "reneg_dump": _build_schema(
        "ind_docto",
        "num_oper",
        "dat_procm",
        "num_contr",
        "val_tot_reneg",
        "ind_reneg",
        "num_orgnz",
        "hor_atulz",
    ),
    "runoff_list": _build_schema("conta", "flag", "num_orgnz"),
    "blocked_list": _build_schema("num_cta_catao", "modalidade"),
    "id_substitutions": _build_schema("cd", "cdtratado"),
    "id_exclusions": _build_schema("cd", "contrt"),
    "lookup_lines": _build_schema(
        _id_field("line_id"), "lookup_name", "file_name", "line_text"
    ),
    "delivered_lines": _build_schema(
        _id_field("line_id"), "doc_name", "producer", "route", "dt_data", "line_text"
    ),
    "register_schemas": _build_schema(_id_field("schema_id"), "file_name", "xsd_text"),
}


@dataclass(frozen=True)
class Archive:
    """Archived tables under ``folder``, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def read_evenly(self, table: str) -> DataFrame:
        """Read and repartition evenly regardless of file sizes. Use when per-row work costs far more than a shuffle."""
        return self.read(table).repartition(get_shuffle_partitions(self.spark))
