"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._locate(name)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def new_name(self, prefix: str) -> str:
        """Generate and reserve a unique name with the given prefix."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def own_names(self) -> set[str]:
        """Return the names reserved by this instance that have not been discarded."""
        return set(self._own)

    def discard(self, name: str) -> None:
        """Recursively delete a path reserved by :meth:`new_name`.

        Raises ``ValueError`` for any other name.
        """
        if name not in self._own:
            raise ValueError(f"{self.path(name)} was not made by this run")
        self._fs.delete(self._locate(name), True)
        self._own.remove(name)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def children(self, name: str) -> list[str]:
        """Return the names directly under a subdirectory, or an empty list if it is missing."""
        matches = self._fs.globStatus(self._locate(f"{name}/*")) or []
        return [match.getPath().getName() for match in matches]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. The target must not exist."""
        temp_name = self.new_name("_draft-")
        try:
            stream = self._fs.create(self._locate(temp_name), False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()
            target_path = self._locate(name)
            self._fs.mkdirs(target_path.getParent())
            if self.exists(name) or not self._fs.rename(
                self._locate(temp_name), target_path
            ):
                raise FileExistsError(self.path(name))
        finally:
            self.discard(temp_name)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
