"""Output directory for files delivered to the regulator, partitioned by business date."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import product
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditflow.layout import RUNOFF, RUNON
from creditflow.operators.documents import AUDIT, REPORT_PREFIX
from creditflow.operators.totals import POPULATIONS
from creditflow.sinks.text_files import (
    can_concat_parts,
    list_ordered_parts,
    iter_partition_folders,
    iter_start_offsets,
    write_files,
    write_parts,
)
from creditflow.sources.text import read_records
from creditflow.storage import FileStore, escape_glob

DEFAULT_FILE_NAMES = {
    RUNON: "register_runon_{date}.xml",
    RUNOFF: "register_runoff_{date}.xml",
    AUDIT: "renegotiated_{date}.txt",
    **{
        REPORT_PREFIX + name: f"modality_total_{name.lower()}_{{date}}.csv"
        for name in POPULATIONS
    },
}

_FILE_KEY = ("dt_data", "content")
_PART_INDEX_SCHEMA = pa.schema(
    {"file_path": "string", "offset": "int64", "dt_data": "string", "content": "string"}
)


@dataclass(frozen=True)
class DeliveryFolder:
    """Delivered files under ``path``. A new delivery overwrites files with the same name and leaves others intact.

    ``names`` overrides entries of ``DEFAULT_FILE_NAMES``. If ``single_file`` is false, each output is a
    ``content=<name>`` directory of part files that form the full file when concatenated in numeric order.
    """

    path: str
    names: Mapping[str, str] = field(default_factory=dict)
    single_file: bool = True

    def __post_init__(self) -> None:
        file_names = {**DEFAULT_FILE_NAMES, **self.names}
        if len(set(file_names.values())) != len(DEFAULT_FILE_NAMES) or any(
            "/" in name for name in file_names.values()
        ):
            raise ValueError(
                f"file names must be distinct, without a slash and for known content: {self.names}"
            )

    def check_writable(self, spark: SparkSession) -> None:
        if self.single_file and not can_concat_parts(spark, self.path):
            raise ValueError(
                f"the file system of {self.path} cannot join part files; deliver them as parts"
            )

    def write(self, lines: DataFrame) -> None:
        """Write the output of one of the ``*_lines`` functions in ``operators.documents``."""
        self.check_writable(lines.sparkSession)
        if self.single_file:
            write_files(lines, self.path, _FILE_KEY, (), self._relative_path)
        else:
            write_parts(lines, self.path, _FILE_KEY, ())

    def dates(self, spark: SparkSession) -> list[str]:
        """List the business dates that have delivered files."""
        return [
            date
            for (date,), _ in iter_partition_folders(
                FileStore(spark, self.path), self.path, 1
            )
        ]

    def read(
        self,
        spark: SparkSession,
        dates: Collection[str],
        content_types: Collection[str],
        separator: str = "\n",
    ) -> DataFrame:
        """Read delivered files with ``read_records``, identifying each file by ``dt_data`` and ``content``.

        ``split_start`` is the byte offset within the full file, even if it was delivered as part files.
        """
        parts = list(self._parts(FileStore(spark, self.path), dates, content_types))
        part_index = spark.createDataFrame(
            pa.Table.from_pylist(parts, _PART_INDEX_SCHEMA)
        )
        records = read_records(
            spark, [escape_glob(part["file_path"]) for part in parts], lineSep=separator
        )
        return records.join(part_index, "file_path").select(
            *_FILE_KEY,
            (col("offset") + col("split_start")).alias("split_start"),
            "ordinal",
            "line_text",
        )

    def _parts(
        self, store: FileStore, dates: Collection[str], content_types: Collection[str]
    ) -> Iterator[dict]:
        partition_paths = (
            {}
            if self.single_file
            else dict(iter_partition_folders(store, self.path, len(_FILE_KEY)))
        )
        for date, content_type in product(dates, content_types):
            if self.single_file:
                parts = [
                    store.entry(
                        f"{self.path}/{self._relative_path(date, content_type)}"
                    )
                ]
            else:
                parts = list_ordered_parts(store, partition_paths[date, content_type])
            for part, offset in zip(parts, iter_start_offsets(parts)):
                yield {
                    "file_path": part.path,
                    "offset": offset,
                    "dt_data": date,
                    "content": content_type,
                }

    def _relative_path(self, date: str, content_type: str) -> str:
        # The date may come from a source header, so URL-encode it before using it in a path.
        safe_date = quote(date, safe="")
        return f"dt_data={safe_date}/" + self.names.get(
            content_type, DEFAULT_FILE_NAMES[content_type]
        ).replace("{date}", safe_date)
