"""Cohort reports and table jobs on the ``persons`` dataset."""

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.operators.aggregates import union_with_labels
from sparkmarts.plans.persons import cohorts, jobs
from sparkmarts.sources.datasets import AS_OF, PERSONS
from sparkmarts.sources.maintenance import recluster, recompress
from sparkmarts.sources.synthetic import random_persons
from sparkmarts.sources.tables import Database


def cohort_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count men and women in the cohort age ranges who were born in January 2000, for four regions."""
    return cohorts.count_birth_cohorts(PERSONS.read(spark, data_dir), AS_OF)


def cohort_married(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count married men and women in the cohort age ranges for region 80."""
    return cohorts.count_married_cohorts(PERSONS.read(spark, data_dir), AS_OF)


def cohort_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's population by gender and age band."""
    return cohorts.build_age_profile(PERSONS.read(spark, data_dir), AS_OF)


def cohort_estimates_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample stratified by region and use it to estimate each region's cohort sizes."""
    persons = PERSONS.read(spark, data_dir)
    sample_table = Database.scratch(spark, "persons").table("persons_sample")
    jobs.write_stratified_sample(persons, sample_table)
    return cohorts.estimate_cohorts(persons, sample_table.read(), AS_OF)


def cohorts_across_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both cohort queries on three layouts, each built from the previous one. All layouts give the same results."""
    tables = jobs.get_persons_tables(Database.scratch(spark, "persons"))
    tables["base"].overwrite(PERSONS.read(spark, data_dir))
    recluster(tables["base"], tables["opt"])
    recompress(tables["opt"], tables["codec"])
    results = {
        layout: cohorts.count_cohorts_by_filter(table.read(), AS_OF)
        for layout, table in tables.items()
    }
    return union_with_labels(results, "layout")


def persons_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the persons table sorted by birth date, with the load time as a column default, and read it back."""
    table = jobs.get_persons_tables(Database.scratch(spark, "persons"))["base"]
    jobs.load_persons_and_report_size(PERSONS.read(spark, data_dir), table, AS_OF)
    return table.read()


def persons_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster the persons table from the birth date layout to the region layout and read it back."""
    tables = jobs.get_persons_tables(Database.scratch(spark, "persons"))
    tables["base"].overwrite(PERSONS.read(spark, data_dir))
    jobs.recluster_persons(tables["base"], tables["opt"])
    return tables["opt"].read()


def persons_recompress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the region-sorted persons table with tuned compression and read it back."""
    tables = jobs.get_persons_tables(Database.scratch(spark, "persons"))
    tables["opt"].overwrite(PERSONS.read(spark, data_dir))
    jobs.recompress_persons(tables["opt"], tables["codec"])
    return tables["codec"].read()


def persons_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the append-only dataset into a table with the latest record per person and read it back."""
    table = Database.scratch(spark, "persons").table("persons_current")
    table.overwrite(jobs.get_latest_records(PERSONS.read(spark, data_dir)))
    return table.read()


def synthetic_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic persons table with the source's row count, sorted by birth date, and read it back."""
    row_count = PERSONS.read(spark, data_dir).count()
    table = Database.scratch(spark, "persons").table(
        "persons_synthetic", jobs.BIRTH_DATE_LAYOUT
    )
    table.recreate_from(random_persons(spark, row_count, as_of=AS_OF), row_count)
    return table.read()
