"""Hadoop file system utilities and scratch storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

WIDE_TABLE_COLUMNS = 50
# Small Parquet pages let readers skip most non-matching rows when filtering on a sorted column.
_WIDE_TABLE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.row.count.limit": "4096",
}

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    path: str
    size: int
    is_folder: bool


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


class FileStore:
    """Metadata operations on the Hadoop file system for ``location``. Table data never passes through this class."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._path = self._hadoop_class("Path")
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._conf)

    @property
    def is_mounted(self) -> bool:
        """Whether files can be opened through the operating system."""
        return self._fs.getUri().getScheme() == "file"

    def mounted_path(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def can_concatenate(self, path: str) -> bool:
        return self._fs.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def starts_with(self, path: str, signature: bytes) -> bool:
        stream = self._fs.open(self._path(path))
        try:
            return all(stream.read() == byte for byte in signature)
        finally:
            stream.close()

    def entry(self, path: str) -> FileEntry:
        return self._entries([self._fs.getFileStatus(self._path(path))])[0]

    def matching(self, pattern: str) -> list[FileEntry]:
        """Return the entries matching a path or glob pattern, or an empty list if none match."""
        return self._entries(self._fs.globStatus(self._path(pattern)) or [])

    def children(self, folder: str) -> list[FileEntry]:
        """List a folder's entries sorted by name, excluding those Spark treats as hidden; empty if it does not exist."""
        entries = (
            self._entries(self._fs.listStatus(self._path(folder)))
            if self.exists(folder)
            else []
        )
        return [entry for entry in entries if not entry.name.startswith(("_", "."))]

    def files_below(self, entry: FileEntry) -> list[FileEntry]:
        """Recursively list a folder's non-hidden files, or return ``[entry]`` if it is a file."""
        if not entry.is_folder:
            return [entry]
        return [
            file
            for child in self.children(entry.path)
            for file in self.files_below(child)
        ]

    def create(self, path: str, content: bytes = b"") -> None:
        stream = self._plain_fs().create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def concatenate(self, target: str, parts: list[str]) -> None:
        """Append ``parts`` to the empty file ``target`` using the file system's native concat."""
        self._plain_fs().concat(
            self._path(target), self._array(self._path, [self._path(p) for p in parts])
        )

    def rename(self, source: str, target: str) -> None:
        """Atomically rename ``source`` to ``target``, overwriting any existing file."""
        source_path = self._path(source)
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._plain_fs().rename(source_path, target_path):
            rename_option = self._hadoop_class("Options$Rename")
            context = self._hadoop_class("FileContext").getFileContext(
                self._fs.getUri(), self._conf
            )
            context.rename(
                source_path,
                target_path,
                self._array(rename_option, [rename_option.OVERWRITE]),
            )

    def new_folder(self, parent: str, label: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, label: str) -> Iterator[str]:
        """Yield a uniquely named folder and delete it when the context exits, even on failure."""
        folder = self.new_folder(parent, label)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)
            self._fs.cancelDeleteOnExit(self._path(folder))

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def _plain_fs(self):
        """Return the raw file system, bypassing the checksum sidecar files that Hadoop writes on mounted disks."""
        return self._fs.getRawFileSystem() if self.is_mounted else self._fs

    def _array(self, java_class, values: list):
        array = self._gateway.new_array(java_class, len(values))
        for index, value in enumerate(values):
            array[index] = value
        return array

    @staticmethod
    def _entries(statuses) -> list[FileEntry]:
        file_metadata = (
            (status.getPath().toString(), status.getLen(), status.isDirectory())
            for status in statuses
        )
        return sorted(
            FileEntry(path.rpartition("/")[2], path, size, is_folder)
            for path, size, is_folder in file_metadata
        )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="creditflow-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the active ``scratch_scope`` exits, or else on application exit."""
    parent = _active_scope.get() or get_checkpoint_folder(spark)
    return FileStore(spark, parent).new_folder(parent, label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch folders created within this context when it exits."""
    parent = _active_scope.get() or get_checkpoint_folder(spark)
    with FileStore(spark, parent).temporary_folder(parent, "scope") as folder:
        token = _active_scope.set(folder)
        try:
            yield
        finally:
            _active_scope.reset(token)


@contextmanager
def job_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch folder for job output that outlives the context; other scratch data is deleted on exit."""
    folder = new_scratch_folder(spark, label)
    with scratch_scope(spark):
        yield folder


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for ``df``. Wide tables skip dictionary encoding, which is slow and saves little space."""
    return (
        df.write.options(**_WIDE_TABLE_OPTIONS)
        if len(df.columns) >= WIDE_TABLE_COLUMNS
        else df.write
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch table and reading it back.

    This truncates the lineage, freezes nondeterministic values, and gives the planner accurate size
    statistics, so that a small result is broadcast and a large one is not.
    """
    folder = new_scratch_folder(df.sparkSession, label)
    parquet_writer(df).mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
