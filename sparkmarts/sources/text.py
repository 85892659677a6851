"""Readers and writers for plain text files and ``key<TAB>count`` files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    left,
    length,
    monotonically_increasing_id,
    struct,
    substring_index,
    when,
)

from sparkmarts.filesystem import count_input_files
from sparkmarts.functions.columns import ColumnOrName, as_column
from sparkmarts.workspace import new_scratch_path

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# monotonically_increasing_id() starts at a multiple of this value in every task.
_ROWS_PER_TASK = 2**33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, directory or glob into a single ``line`` column.

    Raises ``FileNotFoundError`` if the path is missing or has no files, since loading it would wipe the target table.
    """
    try:
        lines = spark.read.schema("line string").text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No input found at {path}") from error
        raise
    if not count_input_files(lines):
        raise FileNotFoundError(f"No input found at {path}: it holds no files")
    return lines


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with ``file_id`` and ``line_no`` sort keys that order them by file path and position in the file.

    Neither key is numeric: a large file is read by several tasks, so ``line_no`` is a struct of the split offset and
    the line's position within that split.
    """
    line_no = struct(
        col("_metadata.file_block_start"),
        monotonically_increasing_id().alias("position"),
    )
    return read_lines(spark, path).select(
        col("_metadata.file_path").alias("file_id"), line_no.alias("line_no"), "line"
    )


def to_text_lines(
    df: DataFrame, column: ColumnOrName, rows_per_file: int = _ROWS_PER_TASK
) -> DataFrame:
    """Select ``column`` as a single ``line`` column, to be written to text files of ``rows_per_file`` lines.

    Readers strip one byte order mark (U+FEFF) from the start of a file, so a leading BOM on a first line is doubled.
    """
    lines = df.select(
        as_column(column).cast("string").alias("line"),
        monotonically_increasing_id().alias("serial"),
    )
    needs_bom = (col("serial") % _ROWS_PER_TASK % rows_per_file == 0) & col(
        "line"
    ).startswith(_BYTE_ORDER_MARK)
    return lines.select(
        concat(when(needs_bom, _BYTE_ORDER_MARK).otherwise(""), "line").alias("line")
    )


def write_lines(df: DataFrame, column: ColumnOrName, path: str) -> None:
    """Overwrite the directory ``path`` with text files containing one value of ``column`` per line."""
    to_text_lines(df, column).write.mode("overwrite").text(path)


def unpack_lines(lines: DataFrame) -> str:
    """Write archived lines as text files to a new shared scratch directory and return its path."""
    output_path = new_scratch_path(lines.sparkSession, "lines")
    write_lines(lines, "line", output_path)
    return output_path


def write_counts(counts: DataFrame, path: str, key: str = "word") -> None:
    """Overwrite the directory ``path`` with unquoted ``key<TAB>cnt`` lines, globally sorted by key."""
    write_lines(counts.orderBy(key), concat_ws("\t", key, "cnt"), path)


def read_counts(spark: SparkSession, path: str, key: str = "word") -> DataFrame:
    """Read all count files in a directory as (``key``, ``cnt``), splitting each line on its last tab."""
    line = col("line")
    count_col = substring_index(line, "\t", -1)
    key_col = left(line, length(line) - length(count_col) - 1)
    return (
        read_lines(spark, path)
        .filter(line != "")
        .select(key_col.alias(key), count_col.cast("bigint").alias("cnt"))
    )
