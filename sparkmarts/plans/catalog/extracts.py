"""Row-level extracts and small aggregates of the catalogue, for validating loads and tracing mart metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, desc_nulls_last, element_at

from sparkmarts.functions.dates import parse_long_date
from sparkmarts.functions.text import (
    first_letters,
    first_number,
    lenient_int,
    split_list,
    trim_upper,
)
from sparkmarts.operators.aggregates import count_subgroups, summarize
from sparkmarts.operators.filters import drop_header_rows, keep_non_blank, keep_not_null
from sparkmarts.operators.joins import with_share_of_total
from sparkmarts.operators.ordering import top_k_rows
from sparkmarts.operators.reshape import explode_list
from sparkmarts.operators.windows import with_growth
from sparkmarts.plans.catalog.marts import (
    count_releases,
    filter_movies_with_valid_duration,
)
from sparkmarts.plans.catalog.queries import typed_titles
from sparkmarts.plans.publishing import PREVIEW_ROWS
from sparkmarts.sources.datasets import TITLES_STAGING


def staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows, excluding CSV headers and rows with a null id."""
    return drop_header_rows(TITLES_STAGING.read(spark, data_dir), "show_id")


def normalized_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's type and rating, trimmed and uppercased."""
    labels = (trim_upper(column).alias(column) for column in ("type", "rating"))
    return TITLES_STAGING.read(spark, data_dir).select("show_id", *labels)


def parsed_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged duration with its parsed amount and unit."""
    return TITLES_STAGING.read(spark, data_dir).select(
        "show_id",
        "duration",
        first_number("duration").alias("amount"),
        first_letters("duration").alias("unit"),
    )


def parsed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged release year with its parsed value as an integer and as a normalized string."""
    year = lenient_int("release_year")
    return TITLES_STAGING.read(spark, data_dir).select(
        "show_id",
        "release_year",
        year.alias("year_no"),
        year.cast("string").alias("year_text"),
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged ``date_added`` string with its parsed date."""
    parsed_date = parse_long_date("date_added").alias("date_added_dt")
    return TITLES_STAGING.read(spark, data_dir).select(
        "show_id", "date_added", parsed_date
    )


def country_list_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and the first and last items of each raw country list, to help detect extra commas."""
    items = split_list("country")
    return TITLES_STAGING.read(spark, data_dir).select(
        "show_id",
        array_size(items).alias("pieces_cnt"),
        element_at(items, 1).alias("first_piece"),
        element_at(items, -1).alias("last_piece"),
    )


def dated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with a non-null type, release year and date added."""
    titles = typed_titles(spark, data_dir).select(
        "show_id", "type", "release_year", "date_added_dt"
    )
    return keep_not_null(titles, "type", "release_year", "date_added_dt")


def credited_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with a non-blank director and country."""
    titles = typed_titles(spark, data_dir).select(
        "show_id", "title", "director", "country"
    )
    return keep_non_blank(titles, "director", "country")


def movie_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies and running times that the duration mart is built from."""
    movies = filter_movies_with_valid_duration(typed_titles(spark, data_dir))
    return movies.select("show_id", "title", col("duration_value").alias("minutes"))


def running_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize movie running times in one row. The result is empty if fewer than 100 are valid."""
    return summarize(movie_running_times(spark, data_dir), "minutes", min_rows=100)


def title_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each title's country list into one row per country."""
    return explode_list(
        typed_titles(spark, data_dir).select("show_id", "country"), "country"
    )


def rating_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's share of titles within each type."""
    counts = (
        typed_titles(spark, data_dir)
        .groupBy("type", "rating")
        .agg(count("*").alias("titles_cnt"))
    )
    return with_share_of_total(counts, ["type"], "titles_cnt")


def yearly_addition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added, distinct types and titles of the most frequent type for each year."""
    titles = keep_not_null(typed_titles(spark, data_dir), "date_added_dt", "type")
    return count_subgroups(
        titles.withColumn("year_added", F.year("date_added_dt")), "year_added", "type"
    )


def release_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth in each type's release count relative to its previous year with releases."""
    releases = count_releases(typed_titles(spark, data_dir))
    return with_growth(
        releases, ["type"], ["release_year"], "titles_cnt", "prev_cnt"
    ).filter(col("prev_cnt") > 0)


def titles_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all titles sorted by date added, descending with nulls last."""
    titles = typed_titles(spark, data_dir).select("date_added_dt", "title", "show_id")
    return titles.orderBy(desc_nulls_last("date_added_dt"), "title", "show_id")


def titles_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first ten titles by id."""
    columns = ["show_id", "title", "type", "release_year"]
    return top_k_rows(
        typed_titles(spark, data_dir).select(*columns), columns, PREVIEW_ROWS
    )
