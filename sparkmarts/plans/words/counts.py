"""Count, rank and look up words. Matching is sensitive to case, punctuation and Unicode normalization form."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit

from sparkmarts.functions.text import words
from sparkmarts.operators.ordering import with_rank_and_coverage
from sparkmarts.operators.sketches import frequent_items


def explode_words(lines_df: DataFrame, text_col: str = "line") -> DataFrame:
    """Tokenize a batch or streaming DataFrame of text into one row per ``word`` occurrence."""
    return lines_df.select(explode(words(text_col)).alias("word"))


def count_words(lines_df: DataFrame, text_col: str = "line") -> DataFrame:
    """Count the occurrences (``cnt``) of each ``word``. Map-side aggregation prevents skew from common words."""
    return (
        explode_words(lines_df, text_col).groupBy("word").agg(count("*").alias("cnt"))
    )


def look_up(counts_df: DataFrame, lookup_words: Sequence[str]) -> DataFrame:
    """Return the ``cnt`` of each word in ``lookup_words``, or 0 if it does not occur."""
    lookup_df = counts_df.sparkSession.tvf.explode(
        lit(list(lookup_words)).cast("array<string>")
    ).toDF("word")
    matched_df = counts_df.filter(col("word").isin(*lookup_words)).select("word", "cnt")
    return (
        matched_df.unionByName(lookup_df.withColumn("cnt", lit(0)))
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"))
    )


def rank_words(counts_df: DataFrame) -> DataFrame:
    """Add each word's frequency rank and the cumulative percentage of all occurrences up to that rank."""
    return with_rank_and_coverage(
        counts_df, [desc("cnt"), "word"], "cnt", "word_rank", "covered_pct"
    )


def find_frequent_words(lines_df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return words with a relative frequency of at least ``min_support``, with approximate counts."""
    return frequent_items(explode_words(lines_df), "word", min_support)
