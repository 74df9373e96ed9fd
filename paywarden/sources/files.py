"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """Checks paths, lists directories and creates marker files. Never deletes or overwrites."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._scala = getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        # Concatenate the paths in the JVM, since one Py4J call per entry would be slow for large directories.
        paths = self._scala.genericWrapArray(
            self._file_util.stat2Paths(self._system.listStatus(self._path(folder)))
        )
        return sorted(
            path.rpartition("/")[2] for path in paths.mkString("\t").split("\t") if path
        )

    def mark(self, path: str) -> None:
        """Create an empty marker file if it does not already exist."""
        self._system.createNewFile(self._path(path))
