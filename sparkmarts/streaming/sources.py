"""Streaming sources: a watched directory, or a stored table replayed in micro-batches."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sparkmarts.filesystem import Folder, count_input_files
from sparkmarts.sources.datasets import Dataset
from sparkmarts.sources.text import to_text_lines
from sparkmarts.workspace import new_scratch_path


@dataclass(frozen=True)
class Inbox:
    """A landing directory for incoming files. A micro-batch reads all new files, up to any file or byte limit."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def lines(self) -> DataFrame:
        """Read incoming text files as a stream with a single ``line`` column."""
        return self._reader("line string").text(self.path)

    def rows(self, schema: str) -> DataFrame:
        """Read incoming Parquet files as a stream."""
        return self._reader(schema).parquet(self.path)

    def _reader(self, schema: str) -> DataStreamReader:
        limits = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxBytesPerTrigger": self.bytes_per_batch,
        }
        return self.spark.readStream.schema(schema).options(
            **{name: limit for name, limit in limits.items() if limit}
        )


@dataclass(frozen=True)
class ReplayConfig:
    """Replay settings: target ``at_least`` micro-batches or more, each of up to about ``size`` bytes."""

    size: int = 1024**3
    at_least: int = 3

    def of_folder(self, spark: SparkSession, path: str) -> Inbox:
        """Return an inbox that replays the files in a directory."""
        num_files = count_input_files(spark.read.format("binaryFile").load(path))
        num_batches = max(
            self.at_least, math.ceil(Folder(spark, path).total_bytes() / self.size)
        )
        return Inbox(spark, path, files_per_batch=math.ceil(num_files / num_batches))

    def send(self, df: DataFrame, path: str) -> Inbox:
        """Append rows to a directory as Parquet files and return its inbox."""
        df.write.mode("append").option(
            "maxRecordsPerFile", self._file_rows(df)
        ).parquet(path)
        return self.of_folder(df.sparkSession, path)

    def send_lines(self, lines: DataFrame, path: str) -> Inbox:
        """Append archived lines to a directory as text files and return its inbox."""
        rows_per_file = self._file_rows(lines)
        to_text_lines(lines, "line", rows_per_file).write.mode("append").option(
            "maxRecordsPerFile", rows_per_file
        ).text(path)
        return self.of_folder(lines.sparkSession, path)

    def _file_rows(self, df: DataFrame) -> int:
        return max(1, math.ceil(df.count() / self.at_least))


def replay_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    config: ReplayConfig = ReplayConfig(),
) -> Inbox:
    """Return an inbox containing all rows of a dataset, for backfilling a stream.

    File streams read whole files, so a dataset with too few files is first split into more in a scratch directory.
    """
    df = dataset.read(spark, data_dir)
    if count_input_files(df) >= max(config.at_least, 2):
        return config.of_folder(spark, dataset.path(data_dir))
    return config.send(df, new_scratch_path(spark, "inbox"))


def replay_lines(lines: DataFrame, config: ReplayConfig = ReplayConfig()) -> Inbox:
    """Write archived lines as text files to a new inbox and return it."""
    return config.send_lines(lines, new_scratch_path(lines.sparkSession, "inbox"))
