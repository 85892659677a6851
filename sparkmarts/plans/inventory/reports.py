"""Reports over an inventory with one row per file. Active files have ``active`` set to 1."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    regexp_replace,
    shiftright,
    when,
)

from sparkmarts.functions.numbers import reduction_percent
from sparkmarts.functions.readable import readable_size
from sparkmarts.operators.chains import resolve_chains
from sparkmarts.operators.joins import lookup_join
from sparkmarts.plans.storage.reports import compression_rate
from sparkmarts.sources.maintenance import TARGET_FILE_BYTES

TABLE = ["db_name", "table_name"]

# A rewritten table's name is its source table's name plus one of these suffixes.
REWRITE_SUFFIX = r"(_opt|_codec)\z"


def build_storage_report(files: DataFrame) -> DataFrame:
    """Count active and inactive files per table, and sum the rows and bytes of the active files."""
    is_active = _is_live()
    measures = ("rows_cnt", "compressed_bytes", "uncompressed_bytes", "index_bytes")
    table_stats = files.groupBy(*TABLE).agg(
        count_if(is_active).alias("active_files"),
        count_if(~is_active).alias("inactive_files"),
        *(
            F.sum(when(is_active, col(measure)).otherwise(0)).alias(measure)
            for measure in measures
        ),
    )
    return table_stats.withColumns(
        {
            "compr_rate": compression_rate(),
            "compressed": readable_size("compressed_bytes"),
        }
    )


def compute_layout_savings(files: DataFrame) -> DataFrame:
    """Compare the compressed size of each rewritten table with its source, counting only active files."""
    sizes = files.filter(_is_live()).groupBy(*TABLE).agg(F.sum("compressed_bytes"))
    sources = sizes.toDF("db_name", "source_table", "src_bytes")
    targets = (
        sizes.toDF("db_name", "target_table", "tgt_bytes")
        .filter(col("target_table").rlike(REWRITE_SUFFIX))
        .withColumn("source_table", regexp_replace("target_table", REWRITE_SUFFIX, ""))
    )
    pairs = sources.join(targets, ["db_name", "source_table"])
    saved_pct = reduction_percent("src_bytes", "tgt_bytes").alias("saved_pct")
    return pairs.select(
        "db_name", "source_table", "target_table", "src_bytes", "tgt_bytes", saved_pct
    )


def plan_compaction(
    files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Find monthly partitions whose active files under ``target_bytes`` would fit into fewer files of that size."""
    small_files = files.filter(_is_live() & (col("compressed_bytes") < target_bytes))
    partitions = small_files.groupBy(*TABLE, "month_key").agg(
        count("*").alias("small_files"),
        F.sum("rows_cnt").alias("small_rows"),
        F.sum("compressed_bytes").alias("small_bytes"),
    )
    target_files = expr(f"greatest(small_bytes - 1, 0) div {target_bytes} + 1")
    return partitions.withColumn("target_files", target_files).filter(
        col("target_files") < col("small_files")
    )


def compute_range_overlap(files: DataFrame) -> DataFrame:
    """Compute, per table, the number of active file pairs with overlapping dates and the maximum overlap depth.

    A sweep-line algorithm avoids materializing the pairs. Files are aggregated into start and end counts per day;
    the ranges starting on a day overlap each other and all ranges that are still open.
    """
    ranges = files.filter(_is_live() & (col("min_date") <= col("max_date")))
    endpoints = ranges.unpivot(TABLE, ["min_date", "max_date"], "end", "day")
    is_start = col("end") == "min_date"
    daily_counts = endpoints.groupBy(*TABLE, "day").agg(
        count_if(is_start).alias("begun"), count_if(~is_start).alias("ended")
    )

    start_count = col("begun")
    open_count = col("still_open")
    prior_days = (
        Window.partitionBy(*TABLE)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sweep = daily_counts.withColumn(
        "still_open",
        coalesce(F.sum(start_count - col("ended")).over(prior_days), lit(0)),
    )
    return sweep.groupBy(*TABLE).agg(
        F.sum(start_count).alias("files_cnt"),
        F.sum(
            start_count * open_count + shiftright(start_count * (start_count - 1), 1)
        ).alias("overlapping_pairs"),
        F.max(start_count + open_count).alias("max_depth"),
    )


def trace_merge_lineage(files: DataFrame) -> DataFrame:
    """Resolve each file to the final file in its merge chain and count the merges.

    ``status`` is 'live' if the final file is active, 'dropped' if it is inactive, or 'broken' if the chain
    references a file missing from the inventory or contains a cycle.
    """
    chains = resolve_chains(
        files.select(
            col("file_id").alias("node"), col("merged_into").alias("successor")
        )
    )
    final_statuses = files.filter(isnull("merged_into")).select(
        col("file_id").alias("last"),
        when(_is_live(), "live").otherwise("dropped").alias("status"),
    )
    return lookup_join(chains, final_statuses, ["last"], "left").select(
        col("node").alias("file_id"),
        col("last").alias("final_file_id"),
        col("hops").cast("int").alias("merges_cnt"),
        coalesce("status", lit("broken")).alias("status"),
    )


def _is_live() -> Column:
    return col("active") == 1
