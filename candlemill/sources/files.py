"""Metadata file I/O (versions, logs, checkpoints) and data file listing on any file system that Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

_APPEND_CAPABILITY = "fs.capability.paths.append"


def list_data_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively list the ``path``, ``bytes`` and ``modified`` time of the folders' files without opening them."""
    files_df = spark.read.load(
        list(folders), "binaryFile", recursiveFileLookup=True, ignoreMissingFiles=True
    )
    return files_df.selectExpr(
        "path",
        "_metadata.file_size AS bytes",
        "unix_micros(_metadata.file_modification_time) AS modified",
    )


class Folder:
    """A folder on local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(root).toString()
        if self.path.startswith("file:") and not self._system.hasPathCapability(
            root, _APPEND_CAPABILITY
        ):
            # Hadoop's checksummed local file system doesn't support append.
            self._system = self._system.getRawFileSystem()

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._at(pattern)) or []
        ]

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._at(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)`` without transferring the other matches from the JVM."""
        statuses = self._system.globStatus(self._at(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_path = f"_drafts/{uuid.uuid4().hex}"
        with closing(self._system.create(self._at(temp_path), False)) as stream:
            stream.write(content)
        self.move(temp_path, name)

    def append_text(self, name: str, text: str) -> None:
        """Append to an existing file. Object stores can't append, so the object is overwritten atomically instead."""
        path = self._at(name)
        if self._system.hasPathCapability(path, _APPEND_CAPABILITY):
            stream = self._system.append(path)
        else:
            text = self.read_text(name) + text
            stream = self._system.create(path, True)
        with closing(stream):
            stream.write(text.encode())

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raises FileExistsError if the target already exists."""
        target = self._at(new_name)
        if self._system.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._at(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
