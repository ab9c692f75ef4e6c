"""Path operations on any filesystem Spark supports: local, HDFS or an object store."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    """File metadata. ``name`` is the path relative to the listed folder."""

    name: str
    uri: str
    size: int
    modified: int


@dataclass(frozen=True)
class Location:
    """A path or URI, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def folder_names(self) -> list[str]:
        """Return the sorted subfolder names, or an empty list if this folder does not exist."""
        fs, path = self.resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def files(self) -> Iterator[StoredFile]:
        """List all files recursively, including hidden files that Spark's own listing skips."""
        fs, path = self.resolve()
        folders = [("", path)] if fs.exists(path) else []
        while folders:
            prefix, folder = folders.pop()
            for entry in fs.listStatus(folder):
                uri = entry.getPath().toString()
                name = prefix + uri.rpartition("/")[2]
                if entry.isDirectory():
                    folders.append((f"{name}/", entry.getPath()))
                else:
                    yield StoredFile(
                        name, uri, entry.getLen(), entry.getModificationTime()
                    )

    def fingerprint(self) -> str:
        """Hash the paths, sizes and modification times of all files under this location without reading them."""
        return hashlib.sha256(repr(sorted(self.files())).encode()).hexdigest()

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to ``target``, which must be on the same filesystem and must not exist."""
        (fs, path), (_, target_path) = self.resolve(), target.resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def copy_to(self, target: "Location") -> None:
        context = self.spark.sparkContext
        file_util = getattr(context._jvm, "org.apache.hadoop.fs.FileUtil")
        if not file_util.copy(
            *self.resolve(),
            *target.resolve(),
            False,
            context._jsc.hadoopConfiguration(),
        ):
            raise OSError(f"Could not copy {self.uri} to {target.uri}")

    def absolute(self) -> "Location":
        """Return the fully qualified location. The catalog would resolve a relative path against its warehouse."""
        fs, path = self.resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        context = self.spark.sparkContext
        path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path
