"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_type(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._files.makeQualified(
            self._path_type(str(path))
        ).toString()

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def subfolders(self, name: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``name``."""
        entries = self._files.listStatus(self._at(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def count_files(self, name: str) -> int:
        """Return the number of entries in the directory ``name``."""
        return len(self._files.listStatus(self._at(name)))

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._at("")).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create the file ``name``. An existing file is never overwritten."""
        target_path = self._at(name)
        temp_path = self._path_type(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _at(self, name: str) -> JavaObject:
        return self._path_type(f"{self.path}/{name}")
