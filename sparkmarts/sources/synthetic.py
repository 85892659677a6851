"""Deterministic synthetic data for load tests. The same seed produces the same rows regardless of partitioning."""

from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from sparkmarts.functions.dates import (
    add_days,
    add_seconds,
    calendar_year_diff,
    load_time,
)
from sparkmarts.functions.draws import RandomColumnGenerator
from sparkmarts.functions.numbers import bucketize
from sparkmarts.operators.ordering import task_count
from sparkmarts.operators.reshape import derive_columns
from sparkmarts.sources.datasets import METRIC_SAMPLES
from sparkmarts.sources.layout import DEFAULT_LAYOUT, Layout

DEFAULT_SEED = 42

# Inclusive upper bounds on a sample's random 32-bit value divided by 500,000. The first matching class is assigned.
METRIC_CLASS_BOUNDS = {"A": 1500, "B": 3000, "C": 4500, "D": 6000, "E": 7300}
LAST_METRIC_CLASS = "F"
METRIC_CLASS_DIVISOR = 500_000
MAX_METRIC_VALUE = 999

# Regions are numbered 20 to 89. Birth dates are normally distributed, in days since 1970-01-01.
FIRST_REGION, REGION_COUNT = 20, 70
BIRTH_DAY_MEAN = 10_000
BIRTH_DAY_DEVIATION = 1_700
MARRIAGE_AGE = 18

COLUMN_KINDS: Mapping[str, Callable[[RandomColumnGenerator, str], Column]] = {
    "uint32": RandomColumnGenerator.uint32,
    "uint64": RandomColumnGenerator.uint64,
    "double": RandomColumnGenerator.fraction,
    "string": lambda rng, name: rng.text(name, max_length=10),
    "timestamp": lambda rng, name: rng.moment(
        name, datetime(1970, 1, 1), datetime(2106, 1, 1)
    ),
    "uuid": RandomColumnGenerator.uuid,
}

# Maps each feed payload column to the COLUMN_KINDS entry that generates it.
PAYLOAD_KINDS = {
    f"{prefix}_{number}": kind
    for prefix, kind in {
        "int": "uint64",
        "str": "string",
        "dt": "timestamp",
        "uuid": "uuid",
    }.items()
    for number in range(1, 6)
}


def random_metrics(
    spark: SparkSession,
    n: int,
    seed: int = DEFAULT_SEED,
    as_of: datetime | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Generate ``n`` metric samples over the 50 days up to ``as_of``, partitioned and sorted for ``layout``.

    The value, timestamp and class all derive from the random ``draw`` column. The UUID accounts for most of the row
    size and is generated after the sort, so the layout cannot reference it.
    """
    rng = RandomColumnGenerator(col("row_no"), seed)
    draw_col = col("draw")
    metrics_df = derive_columns(
        _generate_row_numbers(spark, n),
        draw=rng.uint32("draw"),
        int_val=(draw_col % MAX_METRIC_VALUE + 1).cast("int"),
        dt_val=add_seconds(load_time(as_of), -floor(draw_col / 1000)),
        str_val=bucketize(
            draw_col / METRIC_CLASS_DIVISOR, METRIC_CLASS_BOUNDS, LAST_METRIC_CLASS
        ),
    )
    with_uuid_df = layout.arrange(metrics_df, n).withColumn(
        "uuid_val", rng.uuid("uuid_val")
    )
    return with_uuid_df.select(
        "row_no", "draw", *METRIC_SAMPLES.columns, *layout.partition_columns
    )


def random_persons(
    spark: SparkSession, n: int, seed: int = DEFAULT_SEED, as_of: datetime | None = None
) -> DataFrame:
    """Generate ``n`` person records evenly across regions. A third are men, and about a third of adults are married."""
    row_no, now = col("row_no"), load_time(as_of)
    rng = RandomColumnGenerator(row_no, seed)
    persons_df = derive_columns(
        _generate_row_numbers(spark, n),
        region_no=row_no % REGION_COUNT + FIRST_REGION,
        birth_day=floor(rng.normal("birth_day", BIRTH_DAY_MEAN, BIRTH_DAY_DEVIATION)),
        date_birth=add_days(lit(date(1970, 1, 1)), "birth_day"),
        is_adult=calendar_year_diff("date_birth", now) > MARRIAGE_AGE,
        is_married=col("is_adult") & ((col("region_no") + col("birth_day")) % 3 == 0),
    )
    return persons_df.select(
        "row_no",
        rng.uint64("id").alias("id"),
        col("region_no").cast("string").alias("region"),
        "date_birth",
        (row_no % 3 == 1).cast("smallint").alias("gender"),
        col("is_married").cast("smallint").alias("is_marital"),
        now.alias("dt_create"),
    )


def generate_random_rows(
    spark: SparkSession,
    schema: Mapping[str, str],
    n: int,
    seed: int = DEFAULT_SEED,
    as_of: datetime | None = None,
) -> DataFrame:
    """Generate ``n`` rows with load timestamp ``dt_create``. ``schema`` maps column names to ``COLUMN_KINDS`` keys."""
    return with_random_columns(_generate_row_numbers(spark, n), schema, seed, as_of)


def with_random_columns(
    df: DataFrame,
    schema: Mapping[str, str],
    seed: int = DEFAULT_SEED,
    as_of: datetime | None = None,
) -> DataFrame:
    """Add ``dt_create`` and the random columns in ``schema`` to a batch or streaming DataFrame that has ``row_no``."""
    if unknown_kinds := set(schema.values()) - set(COLUMN_KINDS):
        raise ValueError(
            f"Cannot generate {sorted(unknown_kinds)}; the kinds are {sorted(COLUMN_KINDS)}"
        )
    rng = RandomColumnGenerator(col("row_no"), seed)
    columns = [
        COLUMN_KINDS[kind](rng, name).alias(name) for name, kind in schema.items()
    ]
    return df.select("*", load_time(as_of, "milliseconds").alias("dt_create"), *columns)


def _generate_row_numbers(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(0, n, numPartitions=task_count(spark, n)).toDF("row_no")
