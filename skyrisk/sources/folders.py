"""File utilities for any file system that Spark can access."""

import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._java = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._java, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the directory if the path does not exist."""
        if not self._files.exists(self._hadoop_path(self.path)):
            self._files.mkdirs(self._hadoop_path(self.path))

    def find(self, pattern: str) -> list[str]:
        """Return sorted relative paths matching a glob, or `[]` if the directory is missing."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._hadoop_path(self / name))

    def read_note(self, name: str) -> str | None:
        """Return text saved by `write_note`, or None if it is missing or still being written."""
        if not self.has(name):
            return None
        try:
            with closing(self._files.open(self._hadoop_path(self / name))) as stream:
                return stream.readUTF()
        except Py4JJavaError:
            return None

    def write_note(self, name: str, text: str) -> None:
        """Write up to 64 KB of text to a file."""
        with closing(self._files.create(self._hadoop_path(self / name))) as stream:
            stream.writeUTF(text)

    def stamp_in_order(self, names: Iterable[str]) -> None:
        """Set increasing modification times on the files, at least one millisecond apart."""
        mtime_ms = 0
        for name in names:
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
            self._files.setTimes(self._hadoop_path(self / name), mtime_ms, -1)

    def last(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the rest from the JVM."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    @contextmanager
    def staging(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to `name` once the write succeeds."""
        if self.has(name):
            raise FileExistsError(f"{self / name} already exists")
        staging_name = f"_unfinished-{uuid.uuid4().hex}"
        yield self / staging_name
        self.rename(staging_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or directory."""
        if not self._files.rename(
            self._hadoop_path(self / old_name), self._hadoop_path(self / new_name)
        ):
            raise OSError(f"could not rename {self / old_name} to {new_name}")

    def remove(self, name: str) -> None:
        """Delete a file or directory recursively."""
        self._files.delete(self._hadoop_path(self / name), True)

    def _glob(self, pattern: str) -> Sequence:
        """Return the matching `FileStatus` objects, which Hadoop sorts by name."""
        return self._files.globStatus(self._hadoop_path(self / pattern)) or []


def input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `df`, without passing the list through Python.

    Unlike a scan, the listing includes zero-byte files.
    """
    spark = df.sparkSession
    jvm = df.sparkSession.sparkContext._jvm
    file_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        file_seq, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).toDF("uri")
