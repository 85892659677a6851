"""Analyses of typed titles by country, genre and person."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    isnull,
    posexplode,
    size,
    sort_array,
    trim,
    when,
)

from sparkmarts.functions.numbers import percent
from sparkmarts.functions.text import split_list
from sparkmarts.operators.filters import keep_not_null
from sparkmarts.operators.joins import lookup_join
from sparkmarts.operators.reshape import explode_list
from sparkmarts.operators.windows import top_per_group, with_growth
from sparkmarts.plans.catalog.marts import filter_movies_with_director
from sparkmarts.workspace import materialize

LIST_COLUMNS = ("country", "cast_list", "listed_in")


def explode_list_items(titles: DataFrame) -> DataFrame:
    """Explode the list columns into one row per non-empty item, with its original 1-based position in ``item_no``."""
    unpivoted = titles.unpivot("show_id", list(LIST_COLUMNS), "list_name", "list")
    exploded = unpivoted.select("show_id", "list_name", posexplode(split_list("list")))
    items = exploded.select(
        "show_id",
        "list_name",
        (col("pos") + 1).alias("item_no"),
        trim("col").alias("item"),
    )
    return items.filter(col("item") != "")


def country_genre_trends(titles: DataFrame) -> DataFrame:
    """Count titles per country, genre and release year, with growth and the share of the country's yearly total."""
    dated = keep_not_null(titles, "release_year").select(
        "country", col("listed_in").alias("genre"), "release_year"
    )
    counts = (
        explode_list(
            explode_list(dated, "country", distinct=True), "genre", distinct=True
        )
        .groupBy("country", "genre", "release_year")
        .agg(count("*").alias("titles_cnt"))
    )
    year_total = F.sum("titles_cnt").over(Window.partitionBy("country", "release_year"))
    shares = counts.withColumn("share_pct", percent("titles_cnt", year_total))
    return with_growth(
        shares,
        ["country", "genre"],
        ["release_year"],
        "titles_cnt",
        previous="prev_cnt",
    )


def top_directors_per_country(titles: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` directors by movie count in each country."""
    movies = explode_list(filter_movies_with_director(titles), "country", distinct=True)
    counts = movies.groupBy("country", "director").agg(count("*").alias("movies_cnt"))
    top_directors = top_per_group(
        counts, ["country"], [desc("movies_cnt"), "director"], n
    )
    return top_directors.select("country", "place", "director", "movies_cnt")


def coproduction_pairs(titles: DataFrame) -> DataFrame:
    """Count co-produced titles per country pair, with the pair's Jaccard similarity as a percentage.

    Countries are merged across all rows with the same ``show_id``. Titles are pre-aggregated by country set, so
    pairs are generated once per set rather than once per title. Set size is bounded by the number of distinct
    countries, regardless of duplicate ids.
    """
    country_sets = materialize(
        explode_list(titles, "country")
        .groupBy("show_id")
        .agg(sort_array(collect_set("country")).alias("lineup"))
        .groupBy("lineup")
        .agg(count("*").alias("titles_cnt")),
        "lineups",
    )
    exploded = country_sets.select(
        "lineup", "titles_cnt", posexplode("lineup").alias("place", "country_a")
    )
    totals = materialize(
        exploded.groupBy("country_a").agg(F.sum("titles_cnt").alias("total_a")),
        "country_totals",
    )
    remaining_countries = F.slice("lineup", col("place") + 2, size("lineup"))
    pairs = (
        exploded.withColumn("country_b", explode(remaining_countries))
        .groupBy("country_a", "country_b")
        .agg(F.sum("titles_cnt").alias("titles_cnt"))
    )
    pairs = lookup_join(pairs, totals, ["country_a"])
    pairs = lookup_join(pairs, totals.toDF("country_b", "total_b"), ["country_b"])
    union_size = col("total_a") + col("total_b") - col("titles_cnt")
    return pairs.select(
        "country_a",
        "country_b",
        "titles_cnt",
        percent("titles_cnt", union_size).alias("overlap_pct"),
    )


def mart_drift(
    stored: DataFrame, recomputed: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Compare stored and recomputed counts, labelling each key 'current', 'stale' or 'missing' (not stored)."""
    joined = stored.select(key, col(count_col).alias("stored_cnt")).join(
        recomputed.select(key, col(count_col).alias("fresh_cnt")), key, "full"
    )
    status = (
        when(isnull("stored_cnt"), "missing")
        .when(col("stored_cnt") == col("fresh_cnt"), "current")
        .otherwise("stale")
    )
    return joined.withColumn("status", status)
