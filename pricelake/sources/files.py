"""Minimal wrapper around Hadoop's FileSystem API, for any file system that Spark supports."""

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def child_names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            child.getPath().getName() for child in self._system.listStatus(self._path)
        ]

    def create_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._system.create(self._path, False).close()
