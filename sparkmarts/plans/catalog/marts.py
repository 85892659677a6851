"""The six published catalogue marts. Each takes typed titles and does not deduplicate them before counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, unix_date, year

from sparkmarts.functions.numbers import bucketize, rounded_percent
from sparkmarts.operators.aggregates import summarize
from sparkmarts.operators.filters import keep_non_blank, keep_not_null
from sparkmarts.operators.ordering import top_k_rows
from sparkmarts.operators.reshape import explode_list, with_non_null_column
from sparkmarts.operators.windows import with_growth


def filter_movies_with_director(titles: DataFrame) -> DataFrame:
    """Return movies with a non-blank director."""
    return keep_non_blank(titles.filter(col("type") == "Movie"), "director")


def filter_movies_with_valid_duration(
    titles: DataFrame, max_minutes: int = 299
) -> DataFrame:
    """Return movies with a running time between 1 and ``max_minutes`` minutes."""
    is_movie_in_minutes = (col("type") == "Movie") & (col("duration_unit") == "MIN")
    return titles.filter(
        is_movie_in_minutes & col("duration_value").between(1, max_minutes)
    )


def filter_titles_with_date_added(titles: DataFrame) -> DataFrame:
    """Return titles with a non-null date added, evaluating any upstream date parsing only once per row."""
    return with_non_null_column(titles, "date_added_dt", col("date_added_dt"))


def count_releases(titles: DataFrame) -> DataFrame:
    """Count titles by release year and type. Supports batch and streaming DataFrames."""
    valid_titles = keep_not_null(titles, "release_year", "type")
    return valid_titles.groupBy("release_year", "type").agg(
        count("*").alias("titles_cnt")
    )


def titles_by_type_and_release_year(titles: DataFrame) -> DataFrame:
    """Return release counts sorted by year, with the most frequent type first."""
    return count_releases(titles).orderBy("release_year", desc("titles_cnt"), "type")


def top_countries_by_titles(titles: DataFrame, min_titles: int = 50) -> DataFrame:
    """Return countries listed at least ``min_titles`` times. A co-production counts for each of its countries."""
    counts = (
        explode_list(titles, "country")
        .groupBy("country")
        .agg(count("*").alias("titles_cnt"))
    )
    return counts.filter(col("titles_cnt") >= min_titles).orderBy(
        desc("titles_cnt"), "country"
    )


def top_directors_movies(
    titles: DataFrame, min_movies: int = 5, k: int = 50
) -> DataFrame:
    """Return the top ``k`` directors by movie count. ``director`` is not split, so co-directors count as one."""
    counts = (
        filter_movies_with_director(titles)
        .groupBy("director")
        .agg(count("*").alias("movies_cnt"))
    )
    return top_k_rows(
        counts.filter(col("movies_cnt") >= min_movies),
        [desc("movies_cnt"), "director"],
        k,
    )


def newest_title_per_country(titles: DataFrame) -> DataFrame:
    """Return the most recently added title for each country.

    Ties are broken by the lexicographically smallest ``show_id``, then by the remaining columns.
    """
    output_cols = [
        "show_id",
        "type",
        "title",
        "date_added_dt",
        "release_year",
        "rating",
    ]
    candidates = filter_titles_with_date_added(titles).select(
        "country",
        struct((-unix_date("date_added_dt")).alias("age"), *output_cols).alias(
            "candidate"
        ),
    )
    latest = (
        explode_list(candidates, "country")
        .groupBy("country")
        .agg(F.min("candidate").alias("newest"))
    )
    return (
        latest.select("country", "newest.*")
        .drop("age")
        .orderBy(desc("date_added_dt"), "country")
    )


def movie_duration_segments(
    titles: DataFrame,
    long_from: int = 90,
    max_minutes: int = 299,
    min_titles: int = 100,
) -> DataFrame:
    """Summarize running times for SHORT and LONG movies, keeping segments with at least ``min_titles`` titles."""
    segment = bucketize("duration_value", {"SHORT": long_from - 1}, otherwise="LONG")
    movies = filter_movies_with_valid_duration(titles, max_minutes).withColumn(
        "segment", segment
    )
    summary = summarize(movies, "duration_value", ["segment"], min_titles)
    return summary.toDF(
        "segment", "titles_cnt", "avg_minutes", "min_minutes", "max_minutes"
    ).orderBy("segment")


def yearly_additions_by_type_with_share_and_growth(titles: DataFrame) -> DataFrame:
    """Count titles added per year and type, with each type's share of the year and growth over its previous year.

    A type's first year has no growth value and is excluded, but still counts towards that year's total.
    """
    added_count = col("titles_added_cnt")
    year_total = col("total_titles_added_cnt")
    prev_count = col("prev_year_cnt")
    counts = (
        filter_titles_with_date_added(keep_not_null(titles, "type"))
        .groupBy(year("date_added_dt").alias("year_added"), "type")
        .agg(count("*").alias("titles_added_cnt"))
        .withColumn(
            "total_titles_added_cnt",
            F.sum(added_count).over(Window.partitionBy("year_added")),
        )
    )
    return (
        with_growth(
            counts,
            ["type"],
            ["year_added"],
            "titles_added_cnt",
            previous="prev_year_cnt",
        )
        .filter(prev_count.isNotNull())
        .select(
            "year_added",
            "type",
            added_count,
            year_total,
            rounded_percent(added_count, year_total, "away").alias("share_in_year_pct"),
            prev_count,
            rounded_percent(added_count - prev_count, prev_count, "away").alias(
                "growth_pct"
            ),
        )
        .orderBy("year_added", "type")
    )


# Maps each mart to its primary key columns.
PUBLISHED_MARTS = {
    titles_by_type_and_release_year: ("release_year", "type"),
    top_countries_by_titles: ("country",),
    top_directors_movies: ("director",),
    newest_title_per_country: ("country",),
    movie_duration_segments: ("segment",),
    yearly_additions_by_type_with_share_and_growth: ("year_added", "type"),
}
