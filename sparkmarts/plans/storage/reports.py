"""Storage reports for Parquet tables, aggregated from the footers of all their files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from sparkmarts.functions.numbers import rounded_ratio, reduction_percent
from sparkmarts.functions.readable import readable_size
from sparkmarts.operators.aggregates import union_with_labels
from sparkmarts.operators.filters import Condition, all_of, any_of, matches_all
from sparkmarts.sources.footers import read_footers

Filters = Mapping[str, Sequence[Condition]]


def compression_rate() -> Column:
    """Return ``uncompressed_bytes / compressed_bytes`` rounded to two decimals, or null if nothing is stored."""
    return rounded_ratio("uncompressed_bytes", "compressed_bytes", 2, "even").cast(
        "double"
    )


def get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, file count and size of each table.

    ``index_bytes`` is the size of the Parquet footers, which hold the row group statistics.
    """
    grouped_footers = read_footers(tables).groupBy("table_name")
    return grouped_footers.agg(
        _sum_or_zero("rows_cnt").alias("rows_cnt"),
        count("path").alias("files_cnt"),
        _sum_or_zero("compressed_bytes").alias("compressed_bytes"),
        _sum_or_zero("uncompressed_bytes").alias("uncompressed_bytes"),
        _sum_or_zero("footer_bytes").alias("index_bytes"),
    ).withColumn("compressed", readable_size("compressed_bytes"))


def compare_table_sizes(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return one row with both tables' row counts and sizes, and the percentage of bytes saved by ``target_df``."""
    agg_exprs = [
        _sum_or_zero(when(col("table_name") == side, col(measure))).alias(
            f"{side}_{name}"
        )
        for name, measure in (("rows", "rows_cnt"), ("bytes", "compressed_bytes"))
        for side in ("src", "tgt")
    ]
    derived_cols = {
        "src_compressed": readable_size("src_bytes"),
        "tgt_compressed": readable_size("tgt_bytes"),
        "saved_pct": reduction_percent("src_bytes", "tgt_bytes"),
    }
    return (
        read_footers({"src": source_df, "tgt": target_df})
        .agg(*agg_exprs)
        .withColumns(derived_cols)
    )


def column_sizes(table: DataFrame) -> DataFrame:
    """Return the value count, size and compression ratio of each column, largest first."""
    measures = ("values_cnt", "compressed_bytes", "uncompressed_bytes")
    sizes_df = (
        _read_column_chunks(table)
        .groupBy("column_name")
        .agg(*(_sum_or_zero(measure).alias(measure) for measure in measures))
    )
    return sizes_df.withColumn("compr_rate", compression_rate()).orderBy(
        desc("compressed_bytes"), "column_name"
    )


def column_codecs(table: DataFrame) -> DataFrame:
    """Return each column's data type, codecs and encodings from the file metadata, in schema order."""

    def concat_distinct(names: Column) -> Column:
        return array_join(sort_array(array_distinct(names)), ",")

    column_position = array_position(lit(table.columns), col("column_name")).cast("int")
    declared_type = element_at(
        lit([data_type for _, data_type in table.dtypes]), col("column_no")
    )
    grouped_chunks = (
        _read_column_chunks(table)
        .withColumn("column_no", column_position)
        .groupBy("column_no", "column_name")
    )
    codecs_df = grouped_chunks.agg(
        coalesce(F.max("data_type"), declared_type).alias("data_type"),
        _sum_or_zero("values_cnt").alias("values_cnt"),
        concat_distinct(collect_set("codec")).alias("codecs"),
        concat_distinct(flatten(collect_set("encodings"))).alias("encodings"),
    )
    return codecs_df.orderBy("column_no")


def estimate_scan_costs(
    layouts: Mapping[str, DataFrame], filters: Filters, columns: Sequence[str] = ()
) -> DataFrame:
    """Estimate the rows and bytes scanned for each ``layout`` of a table and each filter ``q``, with table totals.

    A row group is pruned when the min/max statistics of any filtered column rule out a match. ``bytes_to_read``
    is the full size of the remaining row groups, or only of their ``columns`` if specified.
    """
    schema = next(iter(layouts.values())).schema
    row_groups_df = read_footers(layouts).select(
        col("table_name").alias("layout"), inline_outer("blocks")
    )
    scan_predicates = {
        name: all_of(_may_match(cond, schema) for cond in conditions)
        for name, conditions in filters.items()
    }
    projected_bytes = (
        _compressed_bytes(columns) if columns else col("compressed_bytes")
    ).alias("wanted_bytes")
    flagged_df = row_groups_df.select(
        "layout",
        "rows_cnt",
        "compressed_bytes",
        projected_bytes,
        _explode_by_filter(scan_predicates, "needed"),
    )
    return flagged_df.groupBy("layout", "q").agg(
        _sum_or_zero("rows_cnt").alias("rows_total"),
        _sum_or_zero("compressed_bytes").alias("bytes_total"),
        _sum_or_zero(when(col("needed"), col("rows_cnt"))).alias("rows_to_read"),
        _sum_or_zero(when(col("needed"), col("wanted_bytes"))).alias("bytes_to_read"),
    )


def build_scan_report(layouts: Mapping[str, DataFrame], filters: Filters) -> DataFrame:
    """Join the output of :func:`estimate_scan_costs` with the actual number of rows matching each filter."""
    predicates = {name: matches_all(conditions) for name, conditions in filters.items()}
    counts_expr = _explode_by_filter(
        {name: count_if(predicate) for name, predicate in predicates.items()},
        "rows_matching",
    )
    match_counts = {
        name: df.filter(any_of(predicates.values())).select(counts_expr)
        for name, df in layouts.items()
    }
    report_df = estimate_scan_costs(layouts, filters).join(
        union_with_labels(match_counts, "layout"), ["layout", "q"]
    )
    return report_df.select(
        "layout", "q", "rows_total", "rows_matching", "rows_to_read", "bytes_to_read"
    )


def _sum_or_zero(measure: Column | str) -> Column:
    return coalesce(F.sum(measure), lit(0))


def _read_column_chunks(table: DataFrame) -> DataFrame:
    """Read column chunk metadata, adding a placeholder row per column so that empty tables still list columns."""
    chunks_df = read_footers({"table": table}).select(inline(flatten("blocks.chunks")))
    placeholders_df = table.sparkSession.tvf.explode(lit(table.columns)).toDF(
        "column_name"
    )
    return chunks_df.filter(col("column_name").isin(table.columns)).unionByName(
        placeholders_df, allowMissingColumns=True
    )


def _explode_by_filter(values: Mapping[str, Column], value_col: str) -> Column:
    """Build a generator expression that emits one (``q``, ``value_col``) row per filter."""
    return inline(
        array(
            *(
                struct(lit(q).alias("q"), value.alias(value_col))
                for q, value in values.items()
            )
        )
    )


def _compressed_bytes(columns: Sequence[str]) -> Column:
    """Sum the compressed sizes of ``columns`` within a row group."""
    chunks = F.filter("chunks", lambda chunk: chunk["column_name"].isin(*columns))
    return aggregate(
        chunks["compressed_bytes"], lit(0).cast("long"), lambda acc, size: acc + size
    )


def _may_match(condition: Condition, schema: StructType) -> Column:
    """Check whether a row group's min/max statistics allow a match. Defaults to true if statistics are missing."""
    chunk = get(
        F.filter("chunks", lambda chunk: chunk["column_name"] == condition.column), 0
    )
    min_value, max_value = (
        chunk[bound].try_cast(schema[condition.column].dataType)
        for bound in ("least", "greatest")
    )
    return coalesce(condition.may_match(min_value, max_value), lit(True))
