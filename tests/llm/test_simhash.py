"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from sparkmarts.llm import queries
from sparkmarts.llm.simhash import (
    SimHash,
    link_similar_fingerprints,
    drop_near_duplicates,
)
from tests.building import make_df
from tests.comparing import rows
from tests.llm import by_hand
from tests.llm.corpora import make_corpus_df, make_distinct_words, read_rows


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_and_groups_match_reference(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text")
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [by_hand.simhash(text) for _, text in docs]
    groups, _ = by_hand.find_connected_components(
        fingerprints, lambda left, right: distance(left, right) <= 4
    )
    expected = [
        (doc_id, f"{value:016x}", by_hand.get_min_id(ids, group))
        for doc_id, value, group in zip(ids, fingerprints, groups)
    ]
    assert Counter(rows(queries.near_duplicate_documents(spark, corpus))) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "method",
    [
        *(SimHash(radius=radius) for radius in range(6)),
        SimHash(cell_variants=5000),
        SimHash(cell_variants=1),
    ],
)
def test_links_are_unique_within_radius_and_preserve_connected_components(
    spark, method
):
    rng = random.Random(method.radius)
    fingerprints = {0, 1, -1, -2, -(2**63), 2**63 - 1}
    for _ in range(40):
        fingerprints.add(value := rng.getrandbits(64) - 2**63)
        flippable_bits = rng.sample(range(63), rng.choice([7, 63]))
        for _ in range(8):
            fingerprints.add(
                value
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(8)))
            )
    fingerprints = list(fingerprints)
    links = rows(
        link_similar_fingerprints(
            make_df(spark, {"node": "bigint"}, zip(fingerprints)), method
        )
    )
    unique_links = set(map(frozenset, links))
    assert len(unique_links) == len(links) and all(
        0 < distance(*link) <= method.radius for link in links
    )
    components, _ = by_hand.find_connected_components(
        fingerprints, lambda left, right: {left, right} in unique_links
    )
    assert (
        components
        == by_hand.find_connected_components(
            fingerprints, lambda left, right: distance(left, right) <= method.radius
        )[0]
    )


def test_dense_cluster_avoids_all_pairs_linking(spark):
    fingerprints = {
        1 << first | 1 << second for first in range(60) for second in range(60)
    }
    assert link_similar_fingerprints(
        make_df(spark, {"node": "bigint"}, zip(fingerprints))
    ).count() < 20 * len(fingerprints)


def test_keeps_exactly_one_row_per_group(spark, no_broadcast):
    original = make_distinct_words("a", 3000)
    other = make_distinct_words("b", 40)
    expected = [(2, original), (2, other), (7, None), (None, "only without an id")]
    duplicates = [
        (5, original.upper()),
        (4, original + " more"),
        (None, original),
        (3, other),
        (8, " "),
    ]
    docs_df = make_corpus_df(spark, "documents", duplicates + expected + expected)
    assert Counter(
        rows(drop_near_duplicates(docs_df).select("doc_id", "text"))
    ) == Counter(expected)
