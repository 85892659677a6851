"""Reports on the file inventory in ``table_files``, and on the datasets themselves."""

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.operators.aggregates import row_counts
from sparkmarts.plans.inventory import reports
from sparkmarts.sources.datasets import ALL_DATASETS, TABLE_FILES


def inventory_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active and inactive file counts, row counts and sizes for each warehouse table."""
    return reports.build_storage_report(TABLE_FILES.read(spark, data_dir))


def inventory_layout_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the storage savings of each reclustered or recompressed table relative to its source."""
    return reports.compute_layout_savings(TABLE_FILES.read(spark, data_dir))


def inventory_compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly partitions where compacting small files would reduce the file count."""
    return reports.plan_compaction(TABLE_FILES.read(spark, data_dir))


def inventory_range_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure date range overlap among each table's active files."""
    return reports.compute_range_overlap(TABLE_FILES.read(spark, data_dir))


def file_merge_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file to the file that contains its rows after all merges."""
    return reports.trace_merge_lineage(TABLE_FILES.read(spark, data_dir))


def dataset_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each dataset in ``data_dir`` as a delivery completeness check."""
    return row_counts(
        {dataset.name: dataset.read(spark, data_dir) for dataset in ALL_DATASETS}
    )
