"""Directory operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def arrow_location(self) -> str:
        """Return the full path in the format that Arrow's file readers expect."""
        return self.qualified().removeprefix("file:").replace("s3a://", "s3://", 1)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_bytes(self) -> bytes:
        """Read the file at this path on the driver. Intended for small files, such as a model."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def make(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def rename(self, target: "Folder") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._file_system.createNewFile(self._hadoop_path)
