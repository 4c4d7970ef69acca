"""Read-only listing utilities for Hadoop-compatible file systems."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including empty files. The listing stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        return (
            self._file_system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def path_of(self, *names: str) -> str:
        return "/".join([self.path, *filter(None, names)])

    def find(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        return sorted(match.getPath().getName() for match in self._matches(pattern))

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def has(self, pattern: str) -> bool:
        return self.count(pattern) > 0

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self.path_of(name))
        ).getLength()

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return (
            self._file_system.globStatus(self._hadoop_path(self.path_of(pattern))) or []
        )
