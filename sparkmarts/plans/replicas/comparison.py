"""Consistency checks across table replicas. Events are keyed by contract, user and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
    xxhash64,
)

from sparkmarts.operators.aggregates import union_with_labels
from sparkmarts.operators.repeats import deduplicate_within_batches

EVENT_KEY = ["contractid", "userid", "ts"]

MAX_PIVOTED_HOSTS = 32


def count_rows_per_host(replicas_df: DataFrame) -> DataFrame:
    """Count rows per host. A lagging replica has a lower count."""
    return replicas_df.groupBy("host").agg(count("*").alias("rows_cnt")).orderBy("host")


def shortfalls(
    replicas_df: DataFrame, max_pivoted_hosts: int = MAX_PIVOTED_HOSTS
) -> DataFrame:
    """Count missing rows (``missing_cnt``) per host and event, relative to the event's highest count on any host."""
    hosts_df = replicas_df.select("host").distinct()
    hosts = [row.host for row in hosts_df.take(max_pivoted_hosts + 1)]
    counts_df = (
        _count_events_pivoted(replicas_df, hosts)
        if 0 < len(hosts) <= max_pivoted_hosts
        else _count_events_grouped(replicas_df, hosts_df)
    )
    exploded_df = counts_df.select(
        *EVENT_KEY, array_max("held.rows_cnt").alias("most"), inline("held")
    )
    missing_count = (col("most") - col("rows_cnt")).alias("missing_cnt")
    return exploded_df.select("host", *EVENT_KEY, missing_count).filter(
        col("missing_cnt") > 0
    )


def replicas_match(replicas_df: DataFrame) -> bool:
    """Check whether all hosts have the same rows, including duplicates. Uses a checksum to avoid shuffling rows."""
    checksum = F.sum(xxhash64(*EVENT_KEY).cast("decimal(20,0)"))
    return (
        replicas_df.groupBy("host")
        .agg(count("*"), checksum)
        .drop("host")
        .distinct()
        .count()
        <= 1
    )


def compute_daily_lag(replica_a_df: DataFrame, replica_b_df: DataFrame) -> DataFrame:
    """Count each day's distinct events found in both replicas or in only one, for batch or streaming inputs.

    All three counts follow by inclusion-exclusion from the distinct counts of each side and of their union. This
    avoids a join, so in streaming a matching event can arrive arbitrarily late and still update that day's counts.
    """
    labeled_df = union_with_labels(
        {"a": replica_a_df.select(*EVENT_KEY), "b": replica_b_df.select(*EVENT_KEY)},
        "side",
    )
    distinct_df = (
        deduplicate_within_batches(labeled_df)
        .withColumn("side", explode(array("side", lit("either"))))
        .distinct()
    )
    a_count, b_count, union_count = (
        count_if(col("side") == side) for side in ("a", "b", "either")
    )
    return distinct_df.groupBy(col("ts").cast("date").alias("event_day")).agg(
        (a_count + b_count - union_count).alias("both_cnt"),
        (union_count - b_count).alias("only_a_cnt"),
        (union_count - a_count).alias("only_b_cnt"),
    )


def _count_events_pivoted(replicas_df: DataFrame, hosts: list[str]) -> DataFrame:
    """Count rows per event and host in a single shuffle, using one conditional aggregate per host."""
    host_counts = [
        struct(lit(host).alias("host"), count_if(col("host") == host).alias("rows_cnt"))
        for host in hosts
    ]
    return replicas_df.groupBy(*EVENT_KEY).agg(array(*host_counts).alias("held"))


def _count_events_grouped(replicas_df: DataFrame, hosts_df: DataFrame) -> DataFrame:
    """Count rows per event and host when there are too many hosts to pivot, at the cost of a second shuffle."""
    per_host_df = replicas_df.groupBy(*EVENT_KEY, "host").count()
    counts_df = per_host_df.groupBy(*EVENT_KEY).agg(
        map_from_entries(collect_list(struct("host", "count"))).alias("counts")
    )
    host_counts = transform(
        "hosts",
        lambda host: struct(
            host.alias("host"), coalesce(col("counts")[host], lit(0)).alias("rows_cnt")
        ),
    )
    return counts_df.withColumn(
        "hosts", hosts_df.agg(collect_list("host")).scalar()
    ).select(*EVENT_KEY, host_counts.alias("held"))
