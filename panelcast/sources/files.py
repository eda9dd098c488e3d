"""Hadoop FileSystem I/O for small files, such as saved models and commit records."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        """Return whether the named file exists in the folder."""
        return self._system.exists(self._new_path(self._path, name))

    def read(self, name: str) -> bytes:
        """Return the contents of a file."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"another writer created {self.uri}/{name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)
        return path.toString()

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by the running job."""
        self._system.delete(self._path, True)


class CommitLog:
    """An append-only log of numbered files, where the last entry is the current version.

    Each entry is written atomically, so a writer that fails at any point leaves either the
    previous version or the new one.
    """

    def __init__(self, spark: SparkSession, path: str, suffix: str):
        self._folder = Folder(spark, path)
        self._suffix = suffix

    def __len__(self) -> int:
        # Versions are contiguous, so binary search avoids listing a long-running stream's full log.
        high = 1
        while self._folder.has(self._name(high)):
            high *= 2
        low = high // 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.has(self._name(mid)):
                low = mid
            else:
                high = mid
        return low

    def latest(self) -> bytes | None:
        """Return the latest entry, or ``None`` if the log is empty."""
        count = len(self)
        return self._folder.read(self._name(count)) if count else None

    def add(self, content: bytes, number: int | None = None) -> None:
        """Append an entry. Pass ``number`` to fail if another writer already took that version."""
        self._folder.write(self._name(number or len(self) + 1), content)

    def _name(self, number: int) -> str:
        return f"{number:08d}.{self._suffix}"
