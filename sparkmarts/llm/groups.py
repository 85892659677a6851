"""Group rows by the connected components of a graph over their distinct values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from sparkmarts.operators.components import connected_components
from sparkmarts.workspace import Intermediates


def with_group_representative(
    nodes: DataFrame, edges: DataFrame, intermediates: Intermediates
) -> DataFrame:
    """Add ``leader``: the minimum ``first`` in each node's connected component, or its own if the node is isolated.

    A giant component is a hot key. It is aggregated before the shuffle, and adaptive execution splits the skewed join.
    """
    components = connected_components(edges)
    leaders = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    node_leaders = components.join(
        intermediates.materialize(leaders), "component"
    ).drop("component")
    return intermediates.materialize(
        nodes.join(node_leaders, "node", "left").withColumn(
            "leader", coalesce("leader", "first")
        )
    )
