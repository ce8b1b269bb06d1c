"""Folder operations on any file system that Spark can write to."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_type(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str = "") -> str:
        return f"{self.root}/{name}" if name else self.root

    def _at(self, name: str):
        return self._path_type(self.path(name))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def size(self, name: str = "") -> int:
        """Return the total size of a file or folder in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make(self, name: str = "") -> None:
        """Create a folder if it does not exist."""
        if not self.exists(name):
            self._files.mkdirs(self._at(name))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(
                f"could not rename {self.path(source)} to {self.path(target)}"
            )

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._files.setTimes(self._at(name), epoch_millis, -1)


class OwnedFolder(Folder):
    """A uniquely named folder owned by the current run. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{str(parent).rstrip('/')}/{self.name}")

    def moved_out_to(self, root: str) -> OwnedFolder:
        """Return a handle to a subfolder that this run created here and has since moved to ``root``."""
        moved_folder = copy.copy(self)
        moved_folder.root = root
        return moved_folder

    def remove(self) -> None:
        self._files.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._at(""))
