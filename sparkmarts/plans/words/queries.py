"""Word count jobs and reports for the text files archived in ``corpus_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from sparkmarts.functions.text import words
from sparkmarts.operators.aggregates import union_with_labels
from sparkmarts.plans.words import counts, jobs
from sparkmarts.sources.datasets import CORPUS_LINES
from sparkmarts.sources.text import (
    read_counts,
    read_lines,
    unpack_lines,
    write_counts,
    write_lines,
)
from sparkmarts.workspace import new_scratch_path

# Words reported by the lookup queries.
WATCHED_WORDS = ("Innsmouth", "Quorvane", "quorvane", "Quorvane.")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return counts.count_words(CORPUS_LINES.read(spark, data_dir))


def word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in ``WATCHED_WORDS``. Other words are filtered out before the shuffle."""
    return counts.look_up(word_count(spark, data_dir), WATCHED_WORDS)


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full vocabulary by frequency, with cumulative corpus coverage."""
    return counts.rank_words(word_count(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the corpus, without counting the full vocabulary."""
    return counts.find_frequent_words(CORPUS_LINES.read(spark, data_dir))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based word count job on the corpus and read its output back."""
    counts_path = new_scratch_path(spark, "word_counts")
    jobs.publish_word_counts(
        spark, unpack_lines(CORPUS_LINES.read(spark, data_dir)), counts_path
    )
    return read_counts(spark, counts_path)


def word_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the counts, write a one-line result per word in ``WATCHED_WORDS``, and read the results back."""
    output_dir = new_scratch_path(spark, "lookups")
    output_paths = {
        word: f"{output_dir}/word_{index}"
        for index, word in enumerate(WATCHED_WORDS, start=1)
    }
    counts_path = new_scratch_path(spark, "word_counts")
    write_counts(word_count(spark, data_dir), counts_path)
    jobs.publish_lookups(spark, counts_path, output_paths)
    results_df = union_with_labels(
        {word: read_lines(spark, path) for word, path in output_paths.items()}, "word"
    )
    return results_df.select("word", col("line").cast("bigint").alias("cnt"))


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words at each frequency, using the published count files."""
    return (
        word_count_job(spark, data_dir)
        .groupBy("cnt")
        .agg(count("*").alias("words_cnt"))
    )


def unpacked_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the corpus into text files and read them back as lines."""
    return read_lines(spark, unpack_lines(CORPUS_LINES.read(spark, data_dir)))


def vocabulary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct words as a word list, one per line, and read it back."""
    path = new_scratch_path(spark, "vocabulary")
    write_lines(word_count(spark, data_dir), "word", path)
    return read_lines(spark, path).toDF("word")


def file_lengths_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each file's total word count to count files, and read them back."""
    path = new_scratch_path(spark, "file_lengths")
    lengths_df = (
        CORPUS_LINES.read(spark, data_dir)
        .groupBy("file_id")
        .agg(F.sum(size(words("line"))).alias("cnt"))
    )
    write_counts(lengths_df, path, key="file_id")
    return read_counts(spark, path, key="file_id")
