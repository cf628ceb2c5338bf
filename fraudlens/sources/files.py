"""File and directory operations on any file system Spark supports. None of them delete data."""

from pyspark.sql import SparkSession

from fraudlens.errors import StorageError


class HadoopFileSystem:
    """A wrapper around the session's Hadoop file systems, resolved by path."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a single file."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def is_local(self, path: str) -> bool:
        """Return whether ``path`` is on the local file system."""
        return self._open(path)[0].getUri().getScheme() == "file"

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, for readers without the session defaults."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, hadoop_path = self._open(directory)
        if not fs.exists(hadoop_path):
            return []
        # Concatenate in the JVM, since fetching entries individually takes several Py4J calls each.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def partition_values(self, directory: str, column: str) -> list[str]:
        """Return the partition values from the ``<column>=<value>`` subdirectories."""
        parts = (name.partition("=") for name in self.names(directory))
        return [value for name, _, value in parts if name == column]

    def partition_numbers(self, directory: str, column: str) -> list[int]:
        """Return the values of an integer partition column in ascending order."""
        return sorted(map(int, self.partition_values(directory, column)))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        fs, hadoop_path = self._open(path)
        fs.create(hadoop_path, False).close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if ``target`` already exists."""
        fs, hadoop_path = self._open(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path(target)):
            raise StorageError(f"cannot move {source} to {target}")

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
