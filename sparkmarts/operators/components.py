"""Connected components by iterative graph contraction.

Each iteration partitions the edges by node, and every task contracts each local component in its chunk of edges to
one representative. Conflicting representatives for the same node become the edges of the next, smaller graph.
Representatives are the nodes with the lowest random priority, so each iteration eliminates a constant fraction of
the nodes regardless of the graph's diameter (Boegeholz et al., "In-database Connected Component Analysis",
ICDE 2020).
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    first,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from sparkmarts.operators.joins import lookup_join
from sparkmarts.workspace import Intermediates, materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, share_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of the undirected (``source``, ``target``) edges with its ``component`` representative.

    The first and largest iteration partitions edges by source only. For star-shaped graphs, such as group
    memberships, use the centers as sources. Each task holds about ``share_edges`` edges in memory at a time.
    """
    with Intermediates(edges.sparkSession, "components") as staging:
        levels = []
        while True:
            assignments = staging.materialize(
                _contract(staging.materialize(edges), share_edges, seed=len(levels))
            )
            levels.append(assignments.filter("is_first").select("node", "component"))
            conflicts = assignments.filter(F.col("root") != F.col("component")).select(
                "root", "component"
            )
            if conflicts.isEmpty():
                break
            edges = _symmetrize_edges(conflicts.distinct().toDF("source", "target"))

        labels = levels.pop()
        while levels:
            labels = _relabel(levels.pop(), labels)
            if levels:
                labels = staging.materialize(labels)
        return materialize(labels, "component_labels")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse = struct(F.col("target").alias("source"), F.col("source").alias("target"))
    return edges.select(inline(array(struct("source", "target"), reverse)))


def _contract(edges: DataFrame, share_edges: int, seed: int) -> DataFrame:
    """Return one row per node and chunk: the local ``root``, and the node's lowest-priority root as ``component``."""
    node_type = edges.schema["source"].dataType.simpleString()
    # Rebalancing co-locates a node's edges but splits partitions skewed by a hub. Once the graph fits in a single
    # chunk, this is the last iteration.
    partitioned_df = (
        edges.hint("rebalance", "source")
        if edges.count() > share_edges
        else edges.coalesce(1)
    )
    # Sort so that chunks are deterministic across task retries.
    sorted_df = partitioned_df.sortWithinPartitions("source", "target")
    hashed_df = sorted_df.withColumns(
        {f"{col}_priority": xxhash64(lit(seed), col) for col in ("source", "target")}
    )
    schema = f"node {node_type}, root {node_type}, priority bigint"
    roots = hashed_df.mapInArrow(partial(_find_roots_per_chunk, share_edges), schema)
    priority_window = Window.partitionBy("node").orderBy("priority", "root")
    return roots.select(
        "node",
        "root",
        first("root").over(priority_window).alias("component"),
        (row_number().over(priority_window) == 1).alias("is_first"),
    )


def _relabel(labels: DataFrame, coarse_labels: DataFrame) -> DataFrame:
    mapping_df = coarse_labels.select(
        F.col("node").alias("component"), F.col("component").alias("merged_into")
    )
    joined_df = lookup_join(labels, mapping_df, ["component"], "left")
    return joined_df.select(
        "node", coalesce("merged_into", "component").alias("component")
    )


def _find_roots_per_chunk(
    share_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= share_edges:
            yield _find_local_roots(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _find_local_roots(pa.Table.from_batches(chunk))


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-priority node reachable through ``edges``."""
    nodes = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    codes = nodes.indices.to_numpy()
    priority = np.empty(len(nodes.dictionary), np.int64)
    priority[codes] = np.concatenate(
        [edges["source_priority"].to_numpy(), edges["target_priority"].to_numpy()]
    )

    sort_idx = np.argsort(priority)
    rank = np.empty_like(sort_idx)
    rank[sort_idx] = np.arange(len(rank))
    root = sort_idx[lowest_reachable(*np.split(rank[codes], 2), len(rank))[rank]]
    return pa.record_batch(
        {
            "node": nodes.dictionary,
            "root": nodes.dictionary.take(root),
            "priority": priority[root],
        }
    )


def lowest_reachable(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest node id reachable from each of the nodes 0 to ``num_nodes - 1``, by vectorized union-find."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent
