"""Jobs that publish word counts as files and look up words in those files."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from sparkmarts.filesystem import validate_output_path
from sparkmarts.plans.words.counts import count_words, look_up
from sparkmarts.sources.text import read_counts, read_lines, write_counts, write_lines


def publish_word_counts(spark: SparkSession, text_path: str, counts_path: str) -> None:
    """Count the words in a text file or directory, and overwrite ``counts_path`` with sorted count files."""
    validate_output_path(spark, text_path, counts_path)
    write_counts(count_words(read_lines(spark, text_path)), counts_path)


def publish_lookups(
    spark: SparkSession, counts_path: str, output_paths: Mapping[str, str]
) -> dict[str, int]:
    """Overwrite each word's path in ``output_paths`` with a single line containing its count.

    The count files are read once for all words. Returns the counts keyed by word.
    """
    for path in output_paths.values():
        validate_output_path(spark, counts_path, path)
    counts_by_word = dict(
        look_up(read_counts(spark, counts_path), list(output_paths)).collect()
    )
    for word, path in output_paths.items():
        write_lines(spark.sql("SELECT 1"), lit(counts_by_word[word]), path)
    return counts_by_word
