"""Window operators for ranking and period-over-period growth within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, row_number

from sparkmarts.functions.numbers import growth_percent


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark limits each task's output to ``n`` rows per group before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full to one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_growth(
    df: DataFrame,
    keys: Sequence[str],
    period: Sequence[str],
    measure: str,
    previous: str,
) -> DataFrame:
    """Add the prior period's measure as ``previous``, and the percentage change from it as ``growth_pct``.

    ``df`` must have one row per group and period, so that window size is bounded by the number of periods. Gaps are
    not filled: the nearest earlier period is used. Both columns are null in a group's first period.
    """
    previous_value = lag(measure).over(Window.partitionBy(*keys).orderBy(*period))
    return df.withColumn(previous, previous_value).withColumn(
        "growth_pct", growth_percent(measure, previous)
    )
