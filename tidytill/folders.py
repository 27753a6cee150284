"""Directory operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """File system metadata operations for tables and runs. Never reads or writes table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the path of an entry inside this folder."""
        return f"{self.path}/{name}"

    def contains(self, name: str) -> bool:
        """Return whether an entry exists at this relative path."""
        return self._files.exists(self._entry(name))

    def names(self, prefix: str) -> list[str]:
        """Return sorted entry names that start with ``prefix``; empty if the folder is missing."""
        entries = self._files.globStatus(self._entry(f"{prefix}*"))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size of the folder in bytes."""
        return self._files.getContentSummary(self._location).getLength()

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``name`` once the write succeeds."""
        if self.contains(name):
            raise FileExistsError(self.child(name))
        staging_name = f"_draft-{uuid4().hex}"
        yield self.child(staging_name)
        if not self._files.rename(self._entry(staging_name), self._entry(name)):
            raise OSError(f"could not create {self.child(name)}")

    def write_marker(self, name: str, text: str = "") -> None:
        """Atomically create a small marker file. Never overwrites an existing file."""
        with self.drafting(name) as staging_path:
            with closing(
                self._files.create(self._hadoop_path(staging_path), False)
            ) as stream:
                stream.write(text.encode())

    def read_marker(self, name: str) -> str:
        """Return the contents of a file created by :meth:`write_marker`."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted when the application exits.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tidytill-{label}-{uuid4().hex}")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._location, True)
