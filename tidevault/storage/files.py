"""Utilities for small files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

from collections import Counter
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = sc._jvm
        self._system = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def folders_with_rows(self, root: str) -> dict[str, int]:
        """Return Parquet bytes per folder, relative to `root`. Ignore the single file Spark writes for an empty DataFrame."""
        if not self.exists(root):
            return {}
        prefix = self._system.makeQualified(self._path(root)).toString()
        sizes = Counter()
        files = []
        pending_folders = [""]
        while pending_folders:
            folder = pending_folders.pop()
            for entry in self._system.listStatus(self._path(prefix + folder)):
                if "=" in (name := entry.getPath().getName()):
                    pending_folders.append(f"{folder}/{name}")
                elif name.endswith(".parquet"):
                    sizes[folder] += entry.getLen()
                    files.append(entry)
        return (
            {}
            if len(files) == 1 and not self._has_rows(files[0])
            else dict(sorted(sizes.items()))
        )

    def _has_rows(self, file_status: object) -> bool:
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return (
            not reader.readFooter(self._system.getConf(), file_status)
            .getBlocks()
            .isEmpty()
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def modification_times(self, folder: str) -> dict[str, float]:
        """Return the modification time of each folder entry in epoch seconds, keyed by name."""
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if the path already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        self.write_text(temp_path, text)
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            self.remove_own(temp_path)
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"could not publish {path}")
            )

    def remove_own(self, path: str) -> None:
        """Recursively delete a file or folder. Use only for uniquely named paths that the caller created."""
        self._system.delete(self._path(path), True)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent}/{prefix}-{uuid4().hex}"
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder
