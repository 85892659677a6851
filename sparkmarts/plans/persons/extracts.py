"""Row-level extracts of the person registry, for drilling down into cohort counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sparkmarts.functions.dates import calendar_year_diff
from sparkmarts.functions.draws import RandomColumnGenerator
from sparkmarts.functions.numbers import bucketize
from sparkmarts.operators.reshape import derive_columns
from sparkmarts.plans.persons.cohorts import (
    AGE_BANDS,
    BIRTH_PERIOD,
    BIRTH_REGIONS,
    OLDEST_BAND,
    age,
)
from sparkmarts.sources.datasets import AS_OF, PERSONS
from sparkmarts.sources.synthetic import DEFAULT_SEED


def born_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people born in January 2000."""
    return PERSONS.read(spark, data_dir).filter(BIRTH_PERIOD.matches())


def living_in_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people in the four regions of the birth cohort."""
    return PERSONS.read(spark, data_dir).filter(BIRTH_REGIONS.matches())


def banded_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each person's age and age band."""
    persons = PERSONS.read(spark, data_dir).select("id", "date_birth")
    return derive_columns(
        persons, age=age(AS_OF), age_band=bucketize("age", AGE_BANDS, OLDEST_BAND)
    )


def ages_at_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's age in the year their row was loaded. A negative age indicates a future birth date."""
    age_at_load = calendar_year_diff("date_birth", "dt_create").alias("age_at_load")
    return PERSONS.read(spark, data_dir).select(
        "id", "date_birth", "dt_create", age_at_load
    )


def random_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic pseudorandom values per person, for experiment assignment or jitter."""
    rng = RandomColumnGenerator(col("id"), DEFAULT_SEED)
    return PERSONS.read(spark, data_dir).select(
        "id",
        rng.uint32("lot").alias("lot"),
        rng.uint64("token").alias("token"),
        rng.normal("noise", mean=0, deviation=1).alias("noise"),
        rng.uuid("alias").alias("alias"),
    )
