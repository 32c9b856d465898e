"""Small metadata operations on any file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the entry names in a small folder, excluding hidden ones such as ``_SUCCESS``."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return [name for name in names if not name.startswith(("_", "."))]

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the lexicographically last match, if any."""
        matches = self._fs.globStatus(self._path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def make_folder(self) -> None:
        """Create the folder and its parents if they are missing."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file; raise ``FileExistsError`` if the path exists."""
        temp_path = self._new_path(
            self._path.getParent(), f"_pending-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self._path.toString())


class ManagedFolder(Location):
    """A folder with a unique random name. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)
