"""Write the datasets as tables, run maintenance rewrites, and report file statistics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.plans.metrics.jobs import METRICS_LAYOUT
from sparkmarts.plans.persons.cohorts import COHORT_COLUMNS, COHORT_FILTERS
from sparkmarts.plans.persons.jobs import (
    BIRTH_DATE_LAYOUT,
    REGION_LAYOUT,
    TUNED_REGION_LAYOUT,
)
from sparkmarts.plans.replicas.jobs import CONTRACTS_LAYOUT
from sparkmarts.plans.storage import reports
from sparkmarts.plans.storage.advice import (
    advise_layout,
    drop_rejected_candidates,
    write_candidates,
)
from sparkmarts.sources import maintenance, retention
from sparkmarts.sources.datasets import (
    CONTRACT_COPIES,
    METRIC_SAMPLES,
    PERSONS,
    STOCK_PRICES,
)
from sparkmarts.sources.layout import Compression, Layout
from sparkmarts.sources.tables import Database, import_dataset

# Rows per row group when comparing data skipping across layouts.
SMALL_ROW_GROUP_ROWS = 8192

# Rows in the persons table are narrow, so a file of this size already holds millions.
PERSONS_FILE_BYTES = 32 * 1024 * 1024

CANDIDATE_SORT_KEYS = (
    BIRTH_DATE_LAYOUT.sort_by,
    REGION_LAYOUT.sort_by,
    ("region", "date_birth"),
)
CANDIDATE_COMPRESSIONS = (
    Compression("snappy"),
    Compression("zstd", 3, delta_columns=("id", "date_birth")),
)


def table_storage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, file counts and sizes for the metrics, contracts and persons tables."""
    layouts = (
        (METRIC_SAMPLES, METRICS_LAYOUT),
        (CONTRACT_COPIES, CONTRACTS_LAYOUT),
        (PERSONS, BIRTH_DATE_LAYOUT),
    )
    tables = {
        dataset.name: import_dataset(spark, data_dir, dataset, layout).read()
        for dataset, layout in layouts
    }
    return reports.get_table_sizes(tables)


def column_compression_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and compression ratio of each column in the metrics table."""
    return reports.column_sizes(
        import_dataset(spark, data_dir, METRIC_SAMPLES, METRICS_LAYOUT).read_data()
    )


def column_codec_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the codecs and encodings actually used in the tuned persons table's files."""
    return reports.column_codecs(
        import_dataset(spark, data_dir, PERSONS, TUNED_REGION_LAYOUT).read()
    )


def storage_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the space saved by tuned compression on the persons table."""
    source = import_dataset(spark, data_dir, PERSONS, REGION_LAYOUT)
    target = source.database.table("persons_tuned", TUNED_REGION_LAYOUT)
    maintenance.recompress(source, target)
    return reports.compare_table_sizes(source.read(), target.read())


def layout_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort filter's scan cost with persons sorted by birth date ('base') or region ('opt')."""
    layouts = {
        name: import_dataset(
            spark, data_dir, PERSONS, replace(layout, block_rows=SMALL_ROW_GROUP_ROWS)
        ).read()
        for name, layout in (("base", BIRTH_DATE_LAYOUT), ("opt", REGION_LAYOUT))
    }
    return reports.build_scan_report(layouts, COHORT_FILTERS)


def layout_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate layouts of the persons table by cohort filter scan cost, and drop all but the best table."""
    layouts = [
        Layout(sort_by, block_rows=SMALL_ROW_GROUP_ROWS)
        for sort_by in CANDIDATE_SORT_KEYS
    ]
    database = Database.scratch(spark, "layout_advice")
    candidates = write_candidates(
        PERSONS.read(spark, data_dir), layouts, CANDIDATE_COMPRESSIONS, database
    )
    recommendations_df = advise_layout(candidates, COHORT_FILTERS, COHORT_COLUMNS)
    drop_rejected_candidates(candidates, recommendations_df)
    return recommendations_df


def prices_reclustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster the price history from ingestion order to company and date order, and read it back."""
    source = import_dataset(spark, data_dir, STOCK_PRICES)
    target = source.database.table("prices_by_company", Layout(("name", "date")))
    maintenance.recluster(source, target)
    return target.read()


def metrics_recompressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the month-partitioned metrics table with tuned compression, and read it back."""
    source = import_dataset(spark, data_dir, METRIC_SAMPLES, METRICS_LAYOUT)
    tuned_layout = replace(
        METRICS_LAYOUT, compression=Compression("zstd", 3, delta_columns=("int_val",))
    )
    target = source.database.table("metrics_tuned", tuned_layout)
    maintenance.recompress(source, target)
    return target.read()


def register_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the persons table's small unsorted files into a few sorted ones, and read it back."""
    table = Database.scratch(spark, "persons").table("persons", BIRTH_DATE_LAYOUT)
    maintenance.write_uncompacted(PERSONS.read(spark, data_dir), table)
    maintenance.compact(table, PERSONS_FILE_BYTES)
    return table.read()


def merged_file_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the month-partitioned contracts and metrics tables, and count active and superseded files per table."""
    database = Database.scratch(spark, "merges")
    layouts = {"contracts": CONTRACTS_LAYOUT, "metrics": METRICS_LAYOUT}
    tables = [database.table(name, layout) for name, layout in layouts.items()]
    for table, dataset in zip(tables, (CONTRACT_COPIES, METRIC_SAMPLES)):
        maintenance.write_uncompacted(dataset.read(spark, data_dir), table)
        maintenance.compact(table)
    return retention.summarize_file_states(tables).select(
        "table_name", "active_files", "inactive_files"
    )
