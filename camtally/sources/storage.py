"""Folder and small-file operations on any file system that Spark can access."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop `FileSystem` for `root`. All paths are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._path_class(self.url(path))

    def url(self, path: str) -> str:
        return f"{self.root}/{path}" if path else self.root

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def children(self, folder: str = "") -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._files.listStatus(self._path(folder))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def file_sizes(self, path: str) -> dict[str, int]:
        """Return sizes in bytes by relative path, for a Parquet file or a folder of them."""
        if path.endswith(".parquet"):
            return {path: self._files.getFileStatus(self._path(path)).getLen()}
        entries = self._files.listStatus(self._path(path))
        statuses = (entries[index] for index in range(len(entries)))
        sizes = {
            f"{path}/{status.getPath().getName()}": status.getLen()
            for status in statuses
        }
        return {file: size for file, size in sizes.items() if file.endswith(".parquet")}

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None."""
        entries = self._files.globStatus(self._path(pattern))
        return entries[-1].getPath().getName() if entries else None

    def modified_at(self, path: str) -> float:
        """Return the file's modification time in epoch seconds."""
        return self._files.getFileStatus(self._path(path)).getModificationTime() / 1000

    def touch(self, path: str) -> None:
        self._files.setTimes(self._path(path), time.time_ns() // 1_000_000, -1)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        return self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> bool:
        """Create a file atomically. Return False if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, source_path: str, target_path: str) -> bool:
        """Rename without overwriting. Return False if the target already exists."""
        if self.exists(target_path):
            return False
        return self._files.rename(self._path(source_path), self._path(target_path))

    def delete(self, path: str) -> None:
        self._files.delete(self._path(path), True)
