"""Hadoop FileSystem helpers for marker files, directory listings and small metadata files."""

from __future__ import annotations

import contextlib
import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory at a Spark-compatible path (``hdfs://``, ``s3a://`` or no scheme)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def parent(self) -> Location:
        """Return the parent directory."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).getParent().toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path doesn't exist."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime() if fs.exists(path) else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        # Fetch the listing as a single "{a,b}" string to avoid three Py4J calls per entry.
        entries = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        if not entries:
            return []
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(entries)
        parent_path = entries[0].toString().rpartition("/")[0]
        return sorted(f",{listing[1:-1]}".split(f",{parent_path}/")[1:])

    def make_folder(self) -> None:
        """Create this directory and its parents if they don't exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = temp_dir._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_dir

    @contextlib.contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Yield a new, uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = temp_dir._resolve()
        fs.mkdirs(path)
        try:
            yield temp_dir
        finally:
            fs.delete(path, True)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists():
            raise FileExistsError(target.path)
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read(self) -> bytes:
        """Read a small file into memory."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read())

    def create(self, content: bytes) -> None:
        """Atomically create a small file. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_{uuid.uuid4().hex}.draft"
        )
        fs, path = temp_file._resolve()
        stream = fs.create(path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def create_json(self, content: Any) -> None:
        """Serialize ``content`` as JSON and write it atomically with ``create``."""
        self.create(json.dumps(content).encode())
