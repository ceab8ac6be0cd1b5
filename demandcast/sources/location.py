"""Paths on any Hadoop-compatible file system. Used only for listings, renames and small-file I/O."""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._resolve()[1].getName()

    @property
    def parent(self) -> "Location":
        file_system, path = self._resolve()
        return Location(
            self.spark, file_system.makeQualified(path).getParent().toString()
        )

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def children(self) -> Iterator[str]:
        """Return a lazy iterator over the directory's entry names, empty if the directory does not exist."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return (entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, text: str = "") -> None:
        """Create a small text file. Fail without overwriting if it already exists."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Fail without overwriting if the target already exists."""
        (file_system, path), (_, new_path) = self._resolve(), target._resolve()
        file_system.mkdirs(new_path.getParent())
        if file_system.exists(new_path) or not file_system.rename(path, new_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files at or under this location are added, removed or replaced."""
        file_system, path = self._resolve()
        summary = file_system.getContentSummary(path)
        modified_at = file_system.getFileStatus(path).getModificationTime()
        return (
            f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"
        )

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
