"""Storage study steps and the runner that executes them in order."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sparkmarts.plans.metrics.jobs import load_metrics, get_metrics_table
from sparkmarts.plans.metrics.summaries import summarize_by_class
from sparkmarts.plans.persons.cohorts import count_birth_cohorts, count_married_cohorts
from sparkmarts.plans.persons.jobs import load_persons, get_persons_tables
from sparkmarts.plans.querylog.reports import get_recently_finished
from sparkmarts.plans.replicas.comparison import count_rows_per_host
from sparkmarts.plans.storage.reports import (
    column_codecs,
    compare_table_sizes,
    get_table_sizes,
)
from sparkmarts.sources import datasets
from sparkmarts.sources.maintenance import recluster, recompress
from sparkmarts.sources.tables import Database, Table
from sparkmarts.streaming.ingest import ingest_concurrently, get_concurrent_targets
from sparkmarts.streaming.sources import replay_dataset
from sparkmarts.workspace import new_scratch_path, generate_sortable_id

log = logging.getLogger(__name__)


def run_study(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    database: str | None = None,
    as_of: datetime = datasets.AS_OF,
) -> DataFrame:
    """Run all ten steps and return ``step_no``, ``step`` and the step's control total ``rows_cnt``.

    Each run writes its parameters and step results to a new directory under ``output_root`` (by default the shared
    working directory). Tables are recreated in ``database``, by default a new one inside the run directory.
    The run stops at the first failed step; rerunning does not duplicate data.
    """
    run_dir = (
        f"{output_root}/study_{generate_sortable_id()}"
        if output_root
        else new_scratch_path(spark, "study")
    )
    db = (
        Database(spark, database)
        if database
        else Database(spark, run_dir.rsplit("/", 1)[1], f"{run_dir}/tables")
    )
    parameters = {
        "data_dir": data_dir,
        "database": db.name,
        "as_of": str(as_of),
        "spark_version": spark.version,
    }
    spark.createDataFrame(pa.Table.from_pylist([parameters])).write.json(
        f"{run_dir}/parameters"
    )

    study = _StudyRun(spark, data_dir, run_dir, db, as_of)
    steps = {
        "metrics": study.metrics,
        "copies": study.copies,
        "log": study.log,
        "ingest": study.ingest,
        "persons": study.persons,
        "cohorts_base": partial(study.cohorts, "base"),
        "recluster": study.recluster,
        "cohorts_opt": partial(study.cohorts, "opt"),
        "recompress": study.recompress,
        "cohorts_codec": partial(study.cohorts, "codec"),
    }
    control_totals = []
    for step_no, (step, run_step) in enumerate(steps.items(), start=1):
        log.info("Step %d of %d, %s, into %s", step_no, len(steps), step, run_dir)
        control_totals.append(
            {"step_no": step_no, "step": step, "rows_cnt": run_step()}
        )
    schema = pa.schema(
        {"step_no": pa.int32(), "step": pa.string(), "rows_cnt": pa.int64()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(control_totals, schema))


@dataclass(frozen=True)
class _StudyRun:
    """A single study run. Each step writes its results to the run directory and returns its control total."""

    spark: SparkSession
    data_dir: str
    folder: str
    database: Database
    as_of: datetime

    def metrics(self) -> int:
        table = get_metrics_table(self.database)
        load_metrics(self._read(datasets.METRIC_SAMPLES), table)
        self._save("metrics/summary", summarize_by_class(table.read()))
        return self._save_sizes("metrics", table)

    def copies(self) -> int:
        return self._save(
            "copies/row_counts",
            count_rows_per_host(self._read(datasets.CONTRACT_COPIES)),
        ).count()

    def log(self) -> int:
        return self._save(
            "log/recent", get_recently_finished(self._read(datasets.QUERY_LOG))
        ).count()

    def ingest(self) -> int:
        source = replay_dataset(self.spark, self.data_dir, datasets.INGEST_ROWS)
        self._save(
            "ingest/files",
            ingest_concurrently(
                source, self.database, f"{self.folder}/ingest/checkpoint"
            ),
        )
        return self._save_sizes("ingest", *get_concurrent_targets(self.database))

    def persons(self) -> int:
        load_persons(self._read(datasets.PERSONS), self._register("base"), self.as_of)
        return self._save_sizes("persons", self._register("base"))

    def recluster(self) -> int:
        recluster(self._register("base"), self._register("opt"))
        return self._save_sizes("recluster", self._register("opt"))

    def recompress(self) -> int:
        source = self._register("opt")
        target = self._register("codec")
        recompress(source, target)
        self._save(
            "recompress/saving", compare_table_sizes(source.read(), target.read())
        )
        self._save("recompress/codecs", column_codecs(target.read()))
        return self._save_sizes("recompress", target)

    def cohorts(self, layout: str) -> int:
        """Run both cohort queries and return their combined person count, which must be the same for every layout."""
        persons_df = self._register(layout).read()
        by_region_df = self._save(
            f"cohorts_{layout}/by_region", count_birth_cohorts(persons_df, self.as_of)
        )
        married_df = self._save(
            f"cohorts_{layout}/married", count_married_cohorts(persons_df, self.as_of)
        )
        total_df = (
            by_region_df.drop("region")
            .unionByName(married_df)
            .agg(F.sum(col("cnt_male") + col("cnt_female")))
        )
        return total_df.first()[0] or 0

    def _read(self, dataset: datasets.Dataset) -> DataFrame:
        return dataset.read(self.spark, self.data_dir)

    def _register(self, layout: str) -> Table:
        return get_persons_tables(self.database)[layout]

    def _save(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _save_sizes(self, step: str, *tables: Table) -> int:
        """Save the tables' storage sizes and return their total row count."""
        dfs_by_table = {table.name: table.read() for table in tables}
        self._save(f"{step}/sizes", get_table_sizes(dfs_by_table))
        return sum(df.count() for df in dfs_by_table.values())
