"""Resolve pointer chains to their terminal nodes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from sparkmarts.operators.aggregates import union_all
from sparkmarts.operators.joins import lookup_join
from sparkmarts.workspace import Intermediates, materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """Find the terminal node (``last``) and ``hops`` for each (``node``, ``successor``) row. Nodes must be unique.

    A chain ends at a node whose successor is null. If it reaches a missing node or enters a cycle, both output
    columns are null.

    Uses pointer jumping: in each iteration, every unresolved node takes its target's pointer, doubling the distance
    covered. Chains of length n take about log2(n) iterations, and resolved nodes are not rewritten.
    """
    current_df = links.select(
        "node",
        coalesce("successor", "node").alias("last"),
        isnotnull("successor").cast("long").alias("hops"),
        isnull("successor").alias("finished"),
    )
    is_finished, finished_dfs = col("finished"), []
    with Intermediates(links.sparkSession, "chains") as staging:
        while _can_progress(current_df):
            all_nodes_df = union_all([*finished_dfs, current_df])
            finished_dfs.append(current_df.filter(is_finished))
            current_df = staging.materialize(
                _jump_pointers(current_df.filter(~is_finished), all_nodes_df)
            )
        result_cols = (
            when(is_finished, col(column)).alias(column) for column in ("last", "hops")
        )
        return materialize(
            union_all([*finished_dfs, current_df]).select("node", *result_cols),
            "chain_ends",
        )


def _can_progress(current_df: DataFrame) -> bool:
    """Return whether the last iteration resolved some nodes and left others pending.

    The pending node closest to a chain's end always resolves, so if none did, only cycles remain.
    """
    is_finished = col("finished")
    return all(current_df.agg(count_if(is_finished), count_if(~is_finished)).first())


def _jump_pointers(pending_df: DataFrame, all_nodes_df: DataFrame) -> DataFrame:
    targets_df = all_nodes_df.select(
        col("node").alias("last"), struct("last", "hops", "finished").alias("ahead")
    )
    return lookup_join(pending_df, targets_df, ["last"], "left").select(
        "node",
        col("ahead.last").alias("last"),
        (col("hops") + col("ahead.hops")).alias("hops"),
        coalesce("ahead.finished", lit(True)).alias("finished"),
    )
