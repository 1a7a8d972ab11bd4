"""Utilities for listing paths and creating marker files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        matches = self._call("globStatus", pattern) or []
        return sorted(match.getPath().toString() for match in matches)

    def qualified(self, path: str) -> str:
        return self._call("makeQualified", path).toString()

    def exists(self, path: str) -> bool:
        return self._call("exists", path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._call("getContentSummary", path).getLength()

    def touch(self, path: str) -> None:
        self._call("create", path).close()

    def make_folder(self, path: str) -> None:
        if not self._call("mkdirs", path):
            raise OSError(f"could not make the folder {path}")

    def _call(self, method: str, path: str):
        hadoop_path = self._path(path)
        return getattr(hadoop_path.getFileSystem(self._settings), method)(hadoop_path)
