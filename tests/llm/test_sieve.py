"""Test that the Bloom filter split has no false negatives and preserves all rows."""

import pytest

from sparkmarts.llm.sieve import split_by_bloom_filter
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("filter_words", "most_suspects"),
    [(2**20, 1010), (4, 10_000)],
    ids=["roomy", "overfull"],
)
def test_split_has_no_false_negatives_and_preserves_all_rows(
    spark, filter_words, most_suspects
):
    docs_df = spark.range(10_000).selectExpr(
        "nullif(int(id), 0) AS doc_id", "'mine' AS filter_word"
    )
    keys_df = spark.range(0, 10_000, 10).selectExpr("nullif(id, 0) AS doc_id")
    candidates_df, unmatched_df = split_by_bloom_filter(docs_df, keys_df, filter_words)
    assert_same_rows(docs_df, candidates_df.unionByName(unmatched_df))
    assert (
        keys_df.subtract(candidates_df.select("doc_id")).isEmpty()
        and candidates_df.count() <= most_suspects
    )
