"""Key-based upserts and change counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from sparkmarts.operators.aggregates import union_with_labels
from sparkmarts.operators.filters import all_of
from sparkmarts.operators.joins import lookup_join, prefilter_by_keys


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``target``: each change replaces all rows with its key, or is inserted if none match.

    ``changes`` must have one row per key and the columns of ``target`` except ``origin``, which is set to 'updated'
    or 'inserted'. Other target rows are unchanged, including duplicates and rows with null keys.
    """
    unchanged = lookup_join(target, changes.select(*keys), keys, "left_anti")
    matched = (
        prefilter_by_keys(target.select(*keys), changes, keys)
        .distinct()
        .withColumn("origin", lit("updated"))
    )
    upserted = changes.join(matched, list(keys), "left").fillna({"origin": "inserted"})
    return unchanged.unionByName(upserted).select(*target.columns)


def replace_by_key(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace or insert rows using null-safe key equality. Both sides must have one row per key."""
    join_condition = all_of(target[key].eqNullSafe(changes[key]) for key in keys)
    return target.join(changes, join_condition, "left_anti").unionByName(changes)


def count_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with the row counts of two snapshots and the number of added, removed and changed keys.

    Both snapshots must have one row per key.
    """
    combined_df = union_with_labels({"old": before, "new": after}, "_side")
    versions = (
        F.max(when(col("_side") == side, struct(*before.columns))).alias(side)
        for side in ("old", "new")
    )
    old, new = col("old"), col("new")
    return (
        combined_df.groupBy(struct(*keys))
        .agg(*versions)
        .agg(
            count(old).alias("rows_before"),
            count(new).alias("rows_after"),
            count_if(old.isNull()).alias("added_cnt"),
            count_if(new.isNull()).alias("removed_cnt"),
            count_if(old != new).alias("changed_cnt"),
        )
    )
