"""Directory operations on any file system that Spark supports, using the Hadoop FileSystem API."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern)) or []
        )

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file atomically by renaming a temporary file."""
        temp_path = self._child(f".{name}")
        stream = self._files.create(temp_path)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self._rename(temp_path, self._child(name))

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_data_files(self, target: "Folder", prefix: str) -> None:
        """Move the Parquet files to another directory on the same file system, prepending ``prefix`` to their names."""
        for name in self.names():
            if name.endswith(".parquet"):
                self._rename(self._child(name), target._child(prefix + name))

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current job."""
        self._files.delete(self._path, True)

    def _child(self, name: str) -> JavaObject:
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if not self._files.rename(source, target):
            raise OSError(f"Could not move {source} to {target}")


def validate_output_path(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if overwriting the output directory would delete the input."""
    source, target = (
        Folder(spark, path).uri.rstrip("/") + "/" for path in (input_path, output_path)
    )
    if source.startswith(target):
        raise ValueError(
            f"Replacing {output_path} would destroy the input {input_path}"
        )


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their paths to Python."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``. Reuses the scan's file listing, which stays in the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")
