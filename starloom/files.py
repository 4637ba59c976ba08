"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

RETIRED = "_retired"


def _sorted_names(statuses: Iterable) -> list[str]:
    return sorted(status.getPath().getName() for status in statuses)


class Location:
    """A file or directory identified by a Hadoop path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        return _sorted_names(self._fs.listStatus(self._path)) if self.exists() else []

    def names_matching(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob pattern. The directory must exist."""
        return _sorted_names(
            self._fs.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        )

    def size(self) -> int:
        """Return the size in bytes, computed recursively for a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read up to ``limit`` bytes. With no limit, read the whole file into memory (small files only)."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )

    def create(self, content: bytes = b"") -> None:
        """Create a small file and any missing parent directories. Fail if the file already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)

    def publish_as(self, target: "Location") -> None:
        """Rename this fully written file to ``target``, overwriting it. Atomic on POSIX file systems and HDFS."""
        if target.exists() and not target.is_file():
            raise IsADirectoryError(
                f"{target.path} is a folder, not a file that could be replaced"
            )
        if not self._fs.rename(self._path, target._path):
            # Some file systems, such as HDFS, need an explicit OVERWRITE option to rename onto an existing file.
            rename_enum = self._hadoop.Options.Rename
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(self._path, target._path, options)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, creating parent directories. Fail if ``target`` exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def retire(self) -> None:
        """Soft-delete this path by moving it to the sibling ``_retired`` directory, which readers ignore."""
        target = self.parent / RETIRED / self.name
        self.move_to(
            target.parent / f"{uuid.uuid4().hex}-{self.name}"
            if target.exists()
            else target
        )

    def session_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = RunOwnedFolder(self, prefix)
        folder._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        folder = RunOwnedFolder(self, prefix)
        try:
            yield folder
        finally:
            folder.remove()


class RunOwnedFolder(Location):
    """A new, uniquely named directory. Only this class supports deletion, so a run can only delete what it created."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self.path}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)
