"""Tests comparing chain resolution, connected components and centrality with in-memory reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from sparkmarts.operators.centrality import membership_rank
from sparkmarts.operators.chains import resolve_chains
from sparkmarts.operators.components import connected_components
from sparkmarts.plans.catalog import duckdb_sql, queries
from tests.building import make_df
from tests.comparing import rows, arrow_to_rows, run_sql


def reference_components(edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    unvisited, components = set(neighbours), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        components.add(frozenset(component))
    return components


def reference_pagerank(memberships, iterations):
    edges = set(memberships)
    degrees = Counter(member for member, _ in edges)
    group_sizes = Counter(group for _, group in edges)
    scores = {member: 1 / len(degrees) for member in degrees}
    for _ in range(iterations):
        group_scores = Counter()
        for member, group in edges:
            group_scores[group] += scores[member] / degrees[member]
        scores = {member: 0.15 / len(degrees) for member in degrees}
        for member, group in edges:
            scores[member] += 0.85 * group_scores[group] / group_sizes[group]
    return sorted(
        (member, degrees[member], pytest.approx(score, rel=1e-10))
        for member, score in scores.items()
    )


def load_credits(data_dir):
    sql = f"SELECT item, show_id FROM ({duckdb_sql.TITLE_LIST_ITEMS}) WHERE list_name = 'cast_list'"
    return arrow_to_rows(run_sql(sql, data_dir))


def test_resolve_chains_handles_terminating_dangling_and_cyclic_chains(
    spark, no_broadcast
):
    rng = random.Random(3)
    successors = {
        node: rng.choice([None, *rng.choices(range(420), k=30)]) for node in range(400)
    }
    successors |= {node: node + 1 for node in range(1000, 1300)} | {
        1300: None,
        2000: 2000,
    }

    def traverse_chain(node):
        for hops in range(len(successors)):
            if node not in successors:
                break
            if successors[node] is None:
                return node, hops
            node = successors[node]
        return None, None

    resolved_df = resolve_chains(
        make_df(spark, {"node": "bigint", "successor": "bigint"}, successors.items())
    )
    assert sorted(rows(resolved_df)) == sorted(
        (node, *traverse_chain(node)) for node in successors
    )


@pytest.mark.parametrize("share_edges", [150, 1_000_000])
def test_connected_components_handles_long_paths_hubs_and_random_edges(
    spark, configure, no_broadcast, share_edges
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(5)
    edges = (
        [(node, node + 1) for node in range(600)]
        + [(1000, leaf) for leaf in range(1001, 3000)]
        + [(9000, 9000)]
    )
    edges += [
        (rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(550)
    ]
    labels = rows(
        connected_components(
            make_df(spark, {"source": "bigint", "target": "bigint"}, edges), share_edges
        )
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len(dict(labels))
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        edges
    )


def test_splitting_high_degree_nodes_preserves_scores(spark, no_broadcast):
    memberships = [("star", f"g{i}") for i in range(60)] + [
        (f"m{i}", "crowd") for i in range(60)
    ]
    memberships += [(f"m{i % 70}", f"g{i % 45}") for i in range(150)] * 2
    ranks_df = membership_rank(
        make_df(spark, {"member": "string", "group": "string"}, memberships),
        7,
        hub_edges=20,
    )
    assert sorted(rows(ranks_df)) == reference_pagerank(memberships, 7)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_collaboration_groups_match_reference_components(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for component in reference_components(
        (("person", name), ("title", key)) for name, key in load_credits(data_dir)
    ):
        people = [name for node_type, name in component if node_type == "person"]
        group_id_and_size = min(people), len(people)
        expected += [(person, *group_id_and_size) for person in people]
    assert sorted(rows(queries.collaboration_groups(spark, data_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_cast_influence_rank_matches_reference_pagerank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert sorted(
        rows(queries.cast_influence_rank(spark, data_dir))
    ) == reference_pagerank(load_credits(data_dir), 20)
