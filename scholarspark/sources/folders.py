"""Folder utilities for any file system Spark is configured to use: local, HDFS or an object store."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates ``_SUCCESS`` for ``Folder.is_finished``, even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


class Folder:
    """A Hadoop path wrapper with file system operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_finished(self) -> bool:
        """Return whether a Spark write to this folder was committed."""
        return self.child("_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file to the folder."""
        stream = self._files.create(self.child(name)._location)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str | None:
        """Read a small text file from the folder, or return None if the file does not exist."""
        file = self.child(name)
        if not file.exists():
            return None
        stream = self._files.open(file._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()
