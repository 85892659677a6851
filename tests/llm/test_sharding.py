"""Test Hilbert curve invariants, shard balance and data skipping."""

import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import array, expr

from sparkmarts.llm import queries
from sparkmarts.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    shard_bounds,
    write_shards,
)
from tests.comparing import assert_same_rows, rows
from tests.files import assert_fully_sorted
from tests.llm.corpora import read_rows


def assert_balanced_contiguous_shards(sharded_df, num_shards):
    assignments = sorted(rows(sharded_df.select("shard", "slot", "curve_index")))
    sizes = [sum(row[0] == shard for row in assignments) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert all(prev[2] <= curr[2] for prev, curr in pairwise(assignments))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3), (6, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    side = 2**bits
    coords = array(
        *(expr(f"id DIV {side**axis} % {side}") for axis in range(dimensions))
    )
    curve = sorted(
        rows(
            spark.range(side**dimensions).select(
                hilbert_index(coords, dimensions, bits), coords
            )
        )
    )
    assert [index for index, _ in curve] == list(range(side**dimensions))
    assert all(
        sum(abs(a - b) for a, b in zip(prev, curr)) == 1
        for (_, prev), (_, curr) in pairwise(curve)
    )


def test_assigns_each_document_once_to_balanced_shards(spark, corpus):
    sharded_df = queries.document_shards(spark, corpus)
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    )
    assert (
        Counter(
            rows(
                sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard")
            )
        )
        == expected
    )
    assert_balanced_contiguous_shards(sharded_df, 16)


def test_filter_on_either_skewed_dimension_prunes_three_quarters_of_shards(
    spark, tmp_path
):
    grid_df = spark.range(4096).selectExpr(
        "id", "pow(1.5, id % 64) AS size", "printf('s%02d', id DIV 64) AS source"
    )
    sharded_df = assign_hilbert_shards(grid_df, ["size", "source"], 16, ties=["id"])
    bounds_df = shard_bounds(sharded_df, ["size", "source"])
    assert bounds_df.filter("100 BETWEEN min_size AND max_size").count() == 4
    assert bounds_df.filter("'s40' BETWEEN min_source AND max_source").count() == 4
    assert_same_rows(
        sharded_df,
        assign_hilbert_shards(
            grid_df.repartition(3), ["size", "source"], 16, ties=["id"]
        ),
    )

    write_shards(sharded_df, str(tmp_path / "shards"), file_rows=100)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(sharded_df, written_df)
    assert_fully_sorted(written_df, "slot")


def test_duplicate_rows_and_nulls_are_distributed_evenly(spark):
    duplicates_df = spark.range(1003).selectExpr(
        "IF(id < 900, DATE '2020-01-01', NULL) AS day", "string(NULL) AS nothing"
    )
    assert_balanced_contiguous_shards(
        assign_hilbert_shards(duplicates_df, ["day", "nothing"], 7), 7
    )


@pytest.mark.parametrize("options", [{"shards": 0}, {"dimensions": []}, {"bits": 63}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError, match="Sharding takes"):
        assign_hilbert_shards(
            spark.range(1), **{"dimensions": ["id"], "shards": 2} | options
        )
