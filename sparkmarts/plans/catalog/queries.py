"""Catalog jobs, marts and analyses on ``titles_staging`` and the CSV deliveries in ``title_csv_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, desc_nulls_last

from sparkmarts.operators.ordering import write_with_row_numbers
from sparkmarts.plans.catalog import analyses, genres, jobs, marts, network
from sparkmarts.plans.catalog.staging import (
    TITLE_CSV,
    build_quality_report,
    type_titles,
)
from sparkmarts.plans.publishing import publish_marts, list_published_tables
from sparkmarts.sources.datasets import TITLE_CSV_LINES, TITLES_STAGING
from sparkmarts.sources.tables import Database, Table
from sparkmarts.sources.text import unpack_lines
from sparkmarts.workspace import new_scratch_path


def typed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid staged titles with parsed dates, years and durations."""
    return type_titles(TITLES_STAGING.read(spark, data_dir))


def titles_csv_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the deliveries as CSV files and read them as twelve string columns."""
    return TITLE_CSV.read(spark, unpack_lines(TITLE_CSV_LINES.read(spark, data_dir)))


def titles_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged titles into the typed table and read it back."""
    return _load_typed_table(spark, data_dir).read()


def titles_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected staging rows by reason, and loaded rows with missing values or duplicate IDs."""
    return build_quality_report(TITLES_STAGING.read(spark, data_dir))


def titles_by_type_and_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per release year and type."""
    return marts.titles_by_type_and_release_year(typed_titles(spark, data_dir))


def top_countries_by_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries with at least 50 titles."""
    return marts.top_countries_by_titles(typed_titles(spark, data_dir))


def top_directors_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 directors by movie count, among those with at least five movies."""
    return marts.top_directors_movies(typed_titles(spark, data_dir))


def newest_title_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently added title for each country."""
    return marts.newest_title_per_country(typed_titles(spark, data_dir))


def movie_duration_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the durations of short and long movies."""
    return marts.movie_duration_segments(typed_titles(spark, data_dir))


def yearly_additions_by_type_with_share_and_growth(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count titles added per year and type, with share and growth."""
    return marts.yearly_additions_by_type_with_share_and_growth(
        typed_titles(spark, data_dir)
    )


def title_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the country, cast and genre lists into one row per item."""
    return analyses.explode_list_items(typed_titles(spark, data_dir))


def country_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share and growth by country and release year."""
    return analyses.country_genre_trends(typed_titles(spark, data_dir))


def top_directors_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three directors by movie count for each country."""
    return analyses.top_directors_per_country(typed_titles(spark, data_dir))


def country_coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-producing countries and the strength of their association."""
    return analyses.coproduction_pairs(typed_titles(spark, data_dir))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cast members connected by shared titles."""
    return network.find_collaboration_groups(typed_titles(spark, data_dir))


def cast_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank centrality for each cast member."""
    return network.compute_pagerank(typed_titles(spark, data_dir))


def genre_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict primary genres from title descriptions."""
    return genres.suggest_genres(typed_titles(spark, data_dir))


def titles_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog with row numbers ordered by type, year (descending), ID and title, and read it back."""
    path = new_scratch_path(spark, "titles_export")
    titles = typed_titles(spark, data_dir).select(
        "type", "release_year", "show_id", "title"
    )
    write_with_row_numbers(
        titles,
        [asc_nulls_first("type"), desc_nulls_last("release_year"), "show_id", "title"],
        path,
    )
    return spark.read.parquet(path)


def catalog_marts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full catalog job on the CSV deliveries in a new database and list the published tables."""
    csv_path = unpack_lines(TITLE_CSV_LINES.read(spark, data_dir))
    return jobs.publish_catalog(csv_path, Database.scratch(spark, "catalog"))


def staged_marts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six marts from rows that are already staged, and list the tables."""
    typed_table = _load_typed_table(spark, data_dir)
    publish_marts(typed_table, marts.PUBLISHED_MARTS)
    return list_published_tables(typed_table.database)


def directors_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the directors mart and read it back. The second write, from the CSV deliveries, is a no-op."""
    snapshot = Database.scratch(spark, "catalog").table("top_directors_movies")
    snapshot.create_once(top_directors_movies(spark, data_dir))
    snapshot.create_once(marts.top_directors_movies(_read_csv_titles(spark, data_dir)))
    return snapshot.read()


def stale_mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the country mart, append the deliveries, publish again, and report the snapshot's drift."""
    typed_table = _load_typed_table(spark, data_dir)
    publish_marts(typed_table, [marts.top_countries_by_titles])
    typed_table.append(_read_csv_titles(spark, data_dir))
    publish_marts(typed_table, [marts.top_countries_by_titles])
    return jobs.audit_country_mart(typed_table.database)


def titles_upsert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the master table and read it back, with each row's origin."""
    master_table = Database.scratch(spark, "catalog").table(jobs.MASTER_TABLE)
    jobs.initialize_master_table(TITLES_STAGING.read(spark, data_dir), master_table)
    jobs.upsert_titles(TITLE_CSV_LINES.read(spark, data_dir), master_table)
    return master_table.read()


def catalog_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six marts, refresh them from the deliveries, and count the rows that changed in each."""
    typed_table = _load_typed_table(spark, data_dir)
    jobs.initialize_master_table(
        TITLES_STAGING.read(spark, data_dir),
        typed_table.database.table(jobs.MASTER_TABLE),
    )
    publish_marts(typed_table, marts.PUBLISHED_MARTS)
    return jobs.refresh_catalog(
        TITLE_CSV_LINES.read(spark, data_dir), typed_table.database
    )


def _read_csv_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_titles(TITLE_CSV.parse(TITLE_CSV_LINES.read(spark, data_dir)))


def _load_typed_table(spark: SparkSession, data_dir: str) -> Table:
    return jobs.load_titles(
        TITLES_STAGING.read(spark, data_dir), Database.scratch(spark, "catalog")
    )
