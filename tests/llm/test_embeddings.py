"""Test embedding clustering against a brute-force pairwise comparison in double precision."""

import math
from collections import Counter

import numpy as np
import pytest

from sparkmarts.llm import queries
from sparkmarts.llm.embeddings import Buckets, quantise, cluster_similar_vectors
from tests.comparing import rows
from tests.llm import by_hand
from tests.llm.corpora import make_corpus_df, read_rows


def reference_duplicate_groups(vectors, threshold=0.9):
    def valid_or_none(vector):
        return (
            vector
            if vector
            and None not in vector
            and any(vector)
            and all(map(math.isfinite, vector))
            else None
        )

    def are_linked(left, right):
        if not (left and right and len(left) == len(right)):
            return False
        return (
            math.sumprod(left, right)
            / math.sqrt(math.sumprod(left, left) * math.sumprod(right, right))
            >= threshold
        )

    ids = [vec_id for vec_id, _ in vectors]
    groups, link_counts = by_hand.find_connected_components(
        [valid_or_none(vector) for _, vector in vectors], are_linked
    )
    min_ids = [by_hand.get_min_id(ids, group) for group in groups]
    return Counter(
        (
            vec_id,
            link_counts[i],
            min_ids[i],
            vec_id is not None and vec_id == min_ids[i],
        )
        for i, vec_id in enumerate(ids)
    )


def test_groups_match_reference(spark, corpus):
    expected = reference_duplicate_groups(
        read_rows(corpus, "embeddings", "vec_id", "embedding")
    )
    assert Counter(rows(queries.near_duplicate_vectors(spark, corpus))) == expected


@pytest.mark.parametrize(
    ("dimensions", "tile_values"), [(16, 700), (16, 2**19), (1100, 110_000)]
)
def test_borderline_pairs_chains_and_dense_clusters_match_reference(
    spark, no_broadcast, dimensions, tile_values
):
    rng = np.random.default_rng(dimensions)
    vectors = []
    for _ in range(60):
        basis_x, basis_y = np.linalg.qr(rng.normal(size=(dimensions, 2)))[0].T
        angles = np.cumsum(np.arccos(0.9 + rng.normal(0, 1e-5, 4)))
        vectors += [
            (math.cos(angle) * basis_x + math.sin(angle) * basis_y) * 10 ** rng.normal()
            for angle in angles
        ]
    centre = rng.normal(size=dimensions)
    vectors += [centre] * 40 + [
        centre + rng.normal(0, 0.3, dimensions) for _ in range(120)
    ]
    embeddings_df = make_corpus_df(
        spark, "embeddings", zip(rng.permutation(len(vectors)), map(list, vectors))
    )
    expected = reference_duplicate_groups(
        rows(embeddings_df.select("vec_id", "embedding"))
    )
    assert (
        Counter(rows(cluster_similar_vectors(embeddings_df, tile_values=tile_values)))
        == expected
    )


def test_threshold_is_inclusive_and_empty_tiles_do_not_double_count(spark):
    vectors = list(
        enumerate(
            [
                [1, 0, 0, 0],
                [9, 3, 3, 1],
                [0, 0, 0, 1],
                [0, 0, 1, 9],
                [0, 1, 0, 9],
                [0, 5, 0, 0],
            ]
        )
    )
    groups_df = cluster_similar_vectors(
        make_corpus_df(spark, "embeddings", vectors), tile_values=4
    )
    assert sorted(rows(groups_df.drop("kept"))) == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 2, 2),
        (3, 2, 2),
        (4, 2, 2),
        (5, 0, 5),
    ]


def test_bucketing_meets_target_recall_without_duplicate_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(100, 32)), 6, axis=0) + rng.normal(
        0, 0.32, (600, 32)
    )
    embeddings_df = make_corpus_df(
        spark, "embeddings", enumerate([*map(list, vectors), [1, 0], [1, 0.1]])
    )
    exact = {
        vec_id: n_links
        for vec_id, n_links, *_ in reference_duplicate_groups(
            rows(embeddings_df.select("vec_id", "embedding"))
        )
    }
    approx = dict(
        rows(
            cluster_similar_vectors(embeddings_df, 0.9, Buckets(4, 0.95), 600).select(
                "vec_id", "n_links"
            )
        )
    )
    assert approx.keys() == exact.keys() and all(
        approx[vec_id] <= exact[vec_id] for vec_id in exact
    )
    assert sum(approx.values()) >= 0.95 * sum(exact.values()) > 1000


def test_quantisation_error_bound_holds_for_all_pairs():
    vectors = np.random.default_rng(1).standard_cauchy((300, 32))
    codes, scales, errors = quantise(vectors)
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dequantised = codes * scales[:, None]
    assert codes.dtype == np.int8
    assert (
        np.abs(normalised @ normalised.T - dequantised @ dequantised.T)
        <= errors[:, None] + (1 + errors[:, None]) * errors
    ).all()
