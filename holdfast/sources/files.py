"""Small-file I/O and directory listing through the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on the local file system, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(path))
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root_path).toString().rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def entries(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = self._locate(f"{name}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._locate(name)):
            raise OSError(f"could not create {self.path(name)}")
