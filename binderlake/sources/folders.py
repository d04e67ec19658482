"""File operations missing from Spark's reader and writer, for any file system Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


def arrow_uri(qualified_path: str) -> str:
    """Convert a path reported by Spark to a URI that Arrow can open inside a task."""
    scheme, _, rest = qualified_path.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def listed_paths(files: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, including empty files. The listing stays in the JVM."""
    spark = files.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uris_jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    path = url_decode(
        replace(regexp_replace("value", "^([^:/]+):///", "$1:/"), lit("+"), lit("%2B"))
    )
    return DataFrame(uris_jdf, spark).select(path.alias("path"))


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, including its scheme, for use outside Spark."""
        return self._files.makeQualified(self._locate()).toString()

    @property
    def resolved_path(self) -> str:
        """The path of an existing folder, resolved through any mount table such as ``viewfs``."""
        resolved = self._files.resolvePath(self._locate()).toString()
        return self.path if resolved == self.qualified_path else resolved

    def is_open_to_arrow(self) -> bool:
        """Return whether Arrow supports this file system, so that Python tasks can open its files."""
        try:
            FileSystem.from_uri(arrow_uri(self.qualified_path))
        except (ArrowException, OSError):
            return False
        return True

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._locate())

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._locate(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._locate()).getLength()

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        self._files.mkdirs(self._locate())

    def create_temporary(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        self._files.deleteOnExit(self._locate(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new subfolder that is deleted when the ``with`` block exits."""
        temp_folder = self.create_temporary(prefix)
        try:
            yield temp_folder
        finally:
            self._files.delete(self._hadoop_path(temp_folder), True)

    def move(self, name: str, destination: Folder) -> None:
        """Move an entry to another folder, failing if the name already exists there."""
        if destination.has(name) or not self._files.rename(
            self._locate(name), destination._locate(name)
        ):
            raise OSError(f"Cannot move {self.path}/{name} to {destination.path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file. An existing file is never overwritten."""
        temp_path = self._locate(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._locate(pattern)) or ()

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")
