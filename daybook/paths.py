"""Paths on any Spark-supported file system, used for small table and run metadata files."""

from __future__ import annotations

import json
import os
from fnmatch import fnmatchcase
from functools import cached_property
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    name: str
    size: int
    modified: int


class StoragePath:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self._text = os.fspath(path).rstrip("/")

    def __fspath__(self) -> str:
        return self._text

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text}/{name}")

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, os.path.dirname(self._text) or ".")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def files(self, pattern: str = "*") -> list[FileInfo]:
        """List the files matching ``pattern`` at this file or directory path; empty if the path does not exist."""
        if not self.exists():
            return []
        statuses = (
            (status.getPath().getName(), status)
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(
            FileInfo(name, status.getLen(), status.getModificationTime())
            for name, status in statuses
            if fnmatchcase(name, pattern) and status.isFile()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def make_empty_file(self) -> None:
        self._file_system.create(self._path, False).close()

    def read_json(self) -> Any:
        stream = self._file_system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, value: Any) -> None:
        """Atomically write ``value`` as JSON to this path, which must not already exist."""
        temp_path = self.parent / f".draft-{uuid4().hex}"
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(json.dumps(value, default=str).encode() + b"\n")
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not target._file_system.rename(self._path, target._path):
            raise FileExistsError(f"cannot publish {target}: another writer was first")

    def move_over(self, target: StoragePath) -> None:
        """Atomically rename this file to ``target``, overwriting any existing file."""
        file_system = self._file_system
        if file_system.getScheme() == "file":
            # Hadoop would also move the checksum file, causing checksum errors if the file is later edited.
            os.replace(self._path.toUri().getPath(), target._path.toUri().getPath())
            return
        rename_enum = self._hadoop_class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(self._path, target._path, options)

    @cached_property
    def _path(self) -> Any:
        return self._hadoop_class("Path")(self._text)

    @cached_property
    def _file_system(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _hadoop_class(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")


class TemporaryFolder(StoragePath):
    """A uniquely named temporary directory under ``parent``. The library never deletes any other directory.

    It is deleted when the ``with`` block exits, or otherwise on application shutdown.
    """

    def __init__(self, parent: StoragePath, prefix: str) -> None:
        super().__init__(parent.spark, parent / f"{prefix}-{uuid4().hex}")
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
