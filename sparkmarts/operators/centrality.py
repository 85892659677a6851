"""PageRank on a bipartite membership graph, propagating scores from members to groups and back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from sparkmarts.operators.joins import HOT_KEY_ROWS, lookup_join
from sparkmarts.operators.ordering import task_count
from sparkmarts.session import build_tuned_session
from sparkmarts.workspace import Intermediates, cached, materialize

# Checkpointing the scores bounds both the plan depth and the recomputation after an executor is lost.
ITERATIONS_PER_CHECKPOINT = 4

EDGES_PER_TASK = 2_000_000
# Spark does not treat a single partition as hash-partitioned, and would reshuffle the edges on every iteration.
MIN_PARTITIONS = 4

# Every iteration has the same known size, so keep scores co-partitioned with the edges and compile the code only once.
ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def membership_rank(
    memberships: DataFrame,
    iterations: int,
    damping: float = 0.85,
    hub_edges: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute PageRank from (``member``, ``group``) rows, returning ``member``, ``groups_cnt`` and ``score``.

    Scores start uniform and sum to 1. In each iteration, every member splits its score among its groups, every group
    splits its total among its members, and ``1 - damping`` of the overall score is redistributed uniformly instead.

    Cost scales with the number of memberships, not the number of member pairs in a group. Node ids are assigned once,
    edges stay cached and partitioned, and only partial sums are shuffled. The edges of a node with degree above
    ``hub_edges`` are split into shards of about that size.
    """
    spark = memberships.sparkSession
    with Intermediates(spark, "centrality") as staging:
        pairs = staging.materialize(memberships.select("member", "group").distinct())
        members, groups = (
            staging.materialize(_assign_node_ids(pairs, node_col))
            for node_col in ("member", "group")
        )
        member_count, edge_count = members.agg(
            count("*"), F.sum("member_degree")
        ).first()
        uniform_score = 1 / (member_count or 1)

        partitions = max(
            MIN_PARTITIONS, task_count(spark, edge_count or 0, EDGES_PER_TASK)
        )
        session = build_tuned_session(
            spark,
            {**ITERATION_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)},
        )
        pairs_with_ids = lookup_join(
            lookup_join(pairs, members, ["member"]), groups, ["group"], keys_from=pairs
        )
        edges = staging.materialize(pairs_with_ids.drop("member", "group"), session)
        forward = _DirectedEdges(edges, "member", "group", hub_edges)
        reverse = _DirectedEdges(edges, "group", "member", hub_edges)

        damped_score = col("score") * damping + (1 - damping) * uniform_score
        with cached(forward.edges), cached(reverse.edges):
            scores = forward.senders.withColumn("score", lit(uniform_score))
            for iteration in range(iterations):
                if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                    scores = staging.materialize(scores)
                scores = reverse.send(forward.send(scores)).withColumn(
                    "score", damped_score
                )
            scores = staging.materialize(scores, spark)
        ranked_df = members.join(scores, col("member_id") == col("node"))
        return materialize(
            ranked_df.select("member", col("degree").alias("groups_cnt"), "score"),
            "ranks",
        )


def _assign_node_ids(pairs: DataFrame, node_col: str) -> DataFrame:
    degrees = pairs.groupBy(node_col).agg(count("*").alias(f"{node_col}_degree"))
    return degrees.withColumn(f"{node_col}_id", monotonically_increasing_id())


class _DirectedEdges:
    """Edges in one direction, partitioned by the keys used to join them to the sender scores."""

    def __init__(
        self, edges: DataFrame, sender: str, receiver: str, hub_edges: int
    ) -> None:
        directed_df = edges.select(
            f"{sender}_id", f"{sender}_degree", f"{receiver}_id", f"{receiver}_degree"
        )
        directed_df = directed_df.toDF("node", "degree", "receiver", "receiver_degree")
        self.senders = directed_df.select("node", "degree").distinct()
        self._shards = ceil(col("degree") / hub_edges)
        # Sharding adds a shuffle of the scores to every iteration, so use it only if the graph has hubs.
        self._has_hubs = not directed_df.filter(col("degree") > hub_edges).isEmpty()
        self._keys = ["node", "shard"] if self._has_hubs else ["node"]
        sharded_df = directed_df.withColumn(
            "shard", pmod(xxhash64("receiver"), self._shards)
        )
        self.edges = sharded_df.select(
            *self._keys, "receiver", "receiver_degree"
        ).repartition(*self._keys)

    def send(self, scores: DataFrame) -> DataFrame:
        """Split each (``node``, ``degree``, ``score``) row's score across its edges and sum by receiver."""
        if self._has_hubs:
            scores = scores.withColumn(
                "shard", explode(sequence(lit(0), self._shards - 1))
            )
        by_receiver = self.edges.join(scores.hint("shuffle_hash"), self._keys).groupBy(
            "receiver"
        )
        return by_receiver.agg(
            F.max("receiver_degree"), expr("sum(score / degree)")
        ).toDF("node", "degree", "score")
