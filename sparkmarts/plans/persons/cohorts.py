"""Person registry cohorts. Age is the as-of year minus the birth year, and rows are not deduplicated."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from sparkmarts.functions.dates import calendar_year_diff, load_time
from sparkmarts.functions.numbers import bucketize, percent
from sparkmarts.operators.aggregates import union_with_labels
from sparkmarts.operators.filters import Between, Condition, OneOf, matches_all

MALE, FEMALE = 1, 0
MARRIED = 1

# Inclusive age ranges of the male and female cohorts.
MALE_AGES = (20, 40)
FEMALE_AGES = (18, 30)

# Filters for the two standard queries: people born in one month in four regions, and married people in one region.
BIRTH_PERIOD = Between("date_birth", date(2000, 1, 1), date(2000, 1, 31))
BIRTH_REGIONS = OneOf("region", ("20", "25", "43", "59"))
IS_MARRIED = OneOf("is_marital", (MARRIED,))
MARRIED_REGIONS = OneOf("region", ("80",))
COHORT_FILTERS = {
    "q1": (BIRTH_PERIOD, BIRTH_REGIONS),
    "q2": (IS_MARRIED, MARRIED_REGIONS),
}
COHORT_COLUMNS = ("region", "date_birth", "gender", "is_marital")

# Inclusive upper bound of each age band.
AGE_BANDS = {"unborn": -1, "0-17": 17, "18-19": 19, "20-30": 30, "31-40": 40}
OLDEST_BAND = "41+"


def age(as_of: datetime | None = None) -> Column:
    """Return a person's age in the year of ``as_of``, defaulting to the current year."""
    return calendar_year_diff("date_birth", load_time(as_of))


def count_cohorts(
    persons: DataFrame, conditions: Sequence[Condition], as_of: datetime | None = None
) -> DataFrame:
    """Filter to rows matching all ``conditions`` and compute ``cnt_male`` and ``cnt_female`` per region."""
    return (
        persons.filter(matches_all(conditions))
        .groupBy("region")
        .agg(*_cohort_count_columns(as_of))
    )


def count_birth_cohorts(
    persons: DataFrame,
    as_of: datetime | None = None,
    period: Between = BIRTH_PERIOD,
    regions: OneOf = BIRTH_REGIONS,
) -> DataFrame:
    """Return cohort counts of people born in ``period`` for each of ``regions``, sorted by region."""
    return count_cohorts(persons, (period, regions), as_of).orderBy("region")


def count_married_cohorts(
    persons: DataFrame, as_of: datetime | None = None, regions: OneOf = MARRIED_REGIONS
) -> DataFrame:
    """Return cohort counts of married people per region, sorted by region, without the ``region`` column."""
    counts = count_cohorts(persons, (IS_MARRIED, regions), as_of)
    return (counts.orderBy("region") if len(regions.values) > 1 else counts).drop(
        "region"
    )


def count_cohorts_by_filter(
    persons: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return cohort counts for each of the ``COHORT_FILTERS``, labeled by ``q``. Separate scans allow data skipping."""
    return union_with_labels(
        {
            label: count_cohorts(persons, filters, as_of)
            for label, filters in COHORT_FILTERS.items()
        },
        "q",
    )


def build_age_profile(persons: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute total and married counts per region, gender and age band, with each cohort's share of its region."""
    cohorts = persons.groupBy(
        "region",
        "gender",
        bucketize(age(as_of), AGE_BANDS, OLDEST_BAND).alias("age_band"),
    ).agg(
        count("*").alias("persons_cnt"),
        count_if(IS_MARRIED.matches()).alias("married_cnt"),
    )
    region_total = F.sum("persons_cnt").over(Window.partitionBy("region"))
    return cohorts.withColumn(
        "share_in_region_pct", percent("persons_cnt", region_total)
    )


def estimate_cohorts(
    persons: DataFrame, sample: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Estimate cohort counts by scaling a region-stratified sample to the size of each region."""
    region_sizes = persons.groupBy("region").agg(count("*").alias("rows_cnt"))
    sample_counts = sample.groupBy("region").agg(
        count("*").alias("sample_cnt"), *_cohort_count_columns(as_of)
    )
    weight = col("rows_cnt") / col("sample_cnt")
    estimates = (
        (col(f"cnt_{gender}") * weight).alias(f"est_{gender}")
        for gender in ("male", "female")
    )
    return region_sizes.join(sample_counts, "region").select(
        "region", "rows_cnt", "sample_cnt", *estimates
    )


def _cohort_count_columns(as_of: datetime | None) -> list[Column]:
    age_years, gender = age(as_of), col("gender")
    return [
        count_if((gender == MALE) & age_years.between(*MALE_AGES)).alias("cnt_male"),
        count_if((gender == FEMALE) & age_years.between(*FEMALE_AGES)).alias(
            "cnt_female"
        ),
    ]
