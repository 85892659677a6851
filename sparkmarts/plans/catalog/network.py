"""Analyses of the bipartite graph of cast members and titles. Person-to-person edges are never generated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, substr

from sparkmarts.operators.centrality import membership_rank
from sparkmarts.operators.components import connected_components
from sparkmarts.operators.joins import lookup_join
from sparkmarts.operators.reshape import explode_list
from sparkmarts.workspace import materialize

# People and titles share one graph, so a one-character node prefix prevents collisions between names and title ids.
_PERSON, _TITLE = "p", "t"


def explode_cast(titles: DataFrame) -> DataFrame:
    """Explode each cast list into one (``person``, ``show_id``) row per cast member."""
    return explode_list(
        titles.select(col("cast_list").alias("person"), "show_id"), "person"
    )


def find_collaboration_groups(titles: DataFrame) -> DataFrame:
    """Group people into connected components via shared titles, naming each after its alphabetically first member."""
    edges = explode_cast(titles).select(
        concat(lit(_TITLE), "show_id").alias("source"),
        concat(lit(_PERSON), "person").alias("target"),
    )
    people = (
        connected_components(edges)
        .filter(col("node").startswith(_PERSON))
        .select(substr("node", lit(2)).alias("person"), "component")
    )
    groups = people.groupBy("component").agg(
        F.min("person").alias("group_name"), count("*").alias("group_size")
    )
    return lookup_join(people, materialize(groups, "groups"), ["component"]).drop(
        "component"
    )


def compute_pagerank(titles: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each person's title count and PageRank score on the person-title graph. The scores sum to 1."""
    ranks = membership_rank(explode_cast(titles).toDF("member", "group"), iterations)
    return ranks.toDF("person", "titles_cnt", "score")
