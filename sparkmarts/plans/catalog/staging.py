"""Validate catalog deliveries and convert their twelve string columns to the typed schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, isnull, when

from sparkmarts.functions.dates import parse_long_date
from sparkmarts.functions.text import first_letters, first_number, has_text, lenient_int
from sparkmarts.operators.filters import drop_header_rows, keep_non_blank
from sparkmarts.sources.csv import CsvFormat
from sparkmarts.sources.datasets import TITLE_FIELDS

TITLE_CSV = CsvFormat(TITLE_FIELDS)

TYPED_COLUMNS = {
    "show_id": "string",
    "type": "string",
    "title": "string",
    "director": "string",
    "cast_list": "string",
    "country": "string",
    "date_added": "string",
    "date_added_dt": "date",
    "release_year": "int",
    "rating": "string",
    "duration": "string",
    "duration_value": "int",
    "duration_unit": "string",
    "listed_in": "string",
    "description": "string",
}


def filter_valid_titles(staging: DataFrame) -> DataFrame:
    """Drop header rows and rows with a null ID or a blank title."""
    return keep_non_blank(drop_header_rows(staging, "show_id"), "title")


def type_titles(staging: DataFrame) -> DataFrame:
    """Convert valid batch or streaming rows to the ``TYPED_COLUMNS`` schema. Unparseable values become null."""
    parsed_columns = {
        "date_added_dt": parse_long_date("date_added"),
        "release_year": lenient_int("release_year"),
        "duration_value": first_number("duration"),
        "duration_unit": first_letters("duration"),
    }
    return (
        filter_valid_titles(staging).withColumns(parsed_columns).select(*TYPED_COLUMNS)
    )


def build_quality_report(staging: DataFrame) -> DataFrame:
    """Compute ``rows_cnt`` per data quality ``finding`` in a single scan.

    Each staged row is classified as 'null_id', 'header', 'blank_title' or 'loaded'. The other findings count loaded
    rows with a duplicate ID or a missing or invalid date, year or country.
    """
    load_status = (
        when(isnull("show_id"), "null_id")
        .when(col("show_id") == "show_id", "header")
        .when(has_text("title"), "loaded")
        .otherwise("blank_title")
    )
    missing_flags = {
        "no_date": parse_long_date("date_added").isNull(),
        "no_year": lenient_int("release_year").isNull(),
        "no_country": isnull("country") | ~col("country").rlike("[^, ]"),
    }
    is_loaded = col("fate") == "loaded"
    counts = {
        name: count_if(col("fate") == name)
        for name in ("null_id", "header", "blank_title", "loaded")
    }
    counts["repeated_id"] = count_if(is_loaded) - count_distinct(
        when(is_loaded, col("show_id"))
    )
    counts |= {name: count_if(is_loaded & col(name)) for name in missing_flags}
    totals = staging.withColumns({"fate": load_status, **missing_flags}).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return totals.unpivot([], list(counts), "finding", "rows_cnt")
