"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return a URI for ``pyarrow.fs`` on executors, with mount points resolved. The path must exist."""
        return re.sub(
            r"\As3[an]:",
            "s3:",
            self._system.resolvePath(self._path).toUri().toASCIIString(),
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def _matches(self, pattern: str):
        if not self.exists():
            return []
        return self._system.listStatus(
            self._path, self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match the glob ``pattern``."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names`, or None, without fetching the full listing from the JVM."""
        if not (matches := self._matches(pattern)):
            return None
        scala = self._spark._jvm.scala
        statuses = scala.jdk.javaapi.CollectionConverters.asJavaCollection(
            scala.Predef.genericWrapArray(matches)
        )
        return self._spark._jvm.java.util.Collections.max(statuses).getPath().getName()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. An existing ``target`` is never overwritten."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. The file must not already exist."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A new, uniquely named directory under ``parent``, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/rollbook-{uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
