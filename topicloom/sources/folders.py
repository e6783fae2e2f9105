"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

# Force the _SUCCESS marker for tables whose completeness check relies on it, since a cluster may disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str = "") -> bool:
        """Return whether the entry ``name`` (by default, the folder itself) exists."""
        return self._files.exists(self._entry(name))

    def is_complete(self, name: str = "") -> bool:
        """Return whether the subfolder ``name`` (by default, the folder itself) has a ``_SUCCESS`` marker."""
        return self.has(f"{name}/_SUCCESS")

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.has():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(""))
        )

    def partitions(self, column: str) -> list[str]:
        """Return the partition values of ``column`` in this folder."""
        return [
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def make(self, name: str) -> None:
        """Create a subfolder."""
        self._files.mkdirs(self._entry(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the folder."""
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._files.create(self._entry(name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
