"""File system operations not covered by Spark's readers and writers."""

import posixpath
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def require_absent(self) -> None:
        """Fail fast with ``FileExistsError`` if this output path already exists."""
        if self.exists():
            raise FileExistsError(f"Output already exists: {self.path}")

    def count_children(self) -> int:
        """Return the number of entries in this directory, or 0 if it does not exist."""
        return len(self._files.listStatus(self._path)) if self.exists() else 0

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        children = self._files.listStatus(self._path) if self.exists() else []
        return sorted(child.getPath().getName() for child in children)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Rename this file to ``target``, which must not exist yet."""
        target.require_absent()
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def create_for_this_run(self) -> Callable[[], None]:
        """Create a directory deleted on application exit; return a callback to delete it sooner."""

        def cleanup() -> None:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

        self.require_absent()
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        return cleanup
