"""K-means clustering of companies by daily price range and trading volume."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from sparkmarts.functions.numbers import percent
from sparkmarts.workspace import materialize

FEATURES = ("range_pct", "log_volume")
MAX_ATTEMPTS = 10


def trading_profiles(prices: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute mean daily range (% of close) and ln(1 + mean volume) per company with ``min_days`` or more valid rows."""
    daily_range = col("high") - col("low")
    valid_prices = prices.filter(
        isnotnull("name")
        & (col("close") > 0)
        & (daily_range >= 0)
        & (col("volume") >= 0)
    )
    profiles = valid_prices.groupBy("name").agg(
        avg(percent(daily_range, "close")).alias("range_pct"),
        log1p(avg("volume")).alias("log_volume"),
        count("*").alias("days_cnt"),
    )
    return profiles.filter(col("days_cnt") >= min_days).drop("days_cnt")


def cluster_companies(prices: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Return trading profiles with a ``cluster_no`` assigned by k-means on the standardized features.

    Produces ``k`` non-empty clusters, or one per distinct profile if there are fewer than ``k``.
    """
    profiles = materialize(trading_profiles(prices), "trading_profiles")
    scaled_profiles = _standardize_features(profiles, FEATURES)
    k = len(scaled_profiles.select("features").distinct().take(k))
    if k < 2:
        return profiles.withColumn("cluster_no", lit(0))
    for attempt in range(MAX_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed + attempt, tol=1e-6, maxIter=500, predictionCol="cluster_no"
        ).fit(scaled_profiles)
        if all(model.summary.clusterSizes):
            return model.transform(scaled_profiles).drop("features")
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_ATTEMPTS} attempts"
    )


def _standardize_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector of z-scores, using population standard deviation. Constant columns map to 0."""
    # Round first so that scaling does not amplify floating-point noise between otherwise equal means.
    values = [F.round(column, 9) for column in columns]
    stats = df.agg(*(struct(avg(value), stddev_pop(value)) for value in values)).first()
    scaled = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(values, stats)
    ]
    return df.withColumn("features", array_to_vector(array(*scaled)))
