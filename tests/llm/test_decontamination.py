"""Tests for benchmark overlap detection, checked against a brute-force n-gram lookup."""

import random

import pytest

from sparkmarts.llm.decontamination import (
    DecontaminationConfig,
    decontaminate,
    with_benchmark_overlap,
)
from tests.comparing import get_physical_plan, rows
from tests.llm import by_hand
from tests.llm.corpora import make_corpus_df, make_distinct_words, random_text


def longest_match(text, items, ngram_size):
    words = text.split()
    for size in range(len(words), 0, -1):
        eligible_items = [
            item.split()
            for _, item in items
            if size >= min(ngram_size, len(item.split()))
        ]
        benchmark_ngrams = {
            ngram for item in eligible_items for ngram in by_hand.windows(item, size)
        }
        for start, ngram in enumerate(by_hand.windows(words, size)):
            if ngram in benchmark_ngrams:
                return {"words": size, "start": start}
    return None


@pytest.mark.parametrize(
    "search",
    [
        DecontaminationConfig(5),
        DecontaminationConfig(5, shard_bytes=300, block_bytes=250),
    ],
)
def test_matches_do_not_depend_on_shard_or_block_size(spark, search):
    rng = random.Random(4)
    texts = [random_text(rng, rng.randrange(40), 4) for _ in range(200)]
    items = [(i % 15, random_text(rng, rng.randrange(3, 20), 4)) for i in range(20)]
    docs_df = make_corpus_df(spark, "documents", enumerate(texts))
    overlap_df = with_benchmark_overlap(
        docs_df, make_corpus_df(spark, "benchmark", items), search
    ).orderBy("doc_id")
    expected = by_hand.find_benchmark_matches(texts, items, 5)
    for row, (positions, item_ids) in zip(
        overlap_df.toArrow().to_pylist(), expected, strict=True
    ):
        span_boundaries = [
            pos for pos in range(41) if (pos in positions) != (pos - 1 in positions)
        ]
        assert [
            boundary for span in row["hit_spans"] for boundary in span.values()
        ] == span_boundaries
        assert (row["n_hit"], row["item_ids"]) == (len(positions), sorted(item_ids))
        assert row["longest_match"] == longest_match(row["text"], items, 5)


def test_drops_documents_at_five_percent_overlap_without_shuffle(spark):
    item = make_distinct_words("q", 13)
    texts = [
        f"{item} {make_distinct_words('a', 247)}",
        f"{item} {make_distinct_words('a', 248)}",
        make_distinct_words("q", 12),
        None,
    ]
    docs_df = make_corpus_df(spark, "documents", enumerate(texts))
    clean_df = decontaminate(docs_df, make_corpus_df(spark, "benchmark", [(1, item)]))
    assert rows(clean_df) == rows(docs_df)[1:]
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_empty_benchmark_keeps_all_documents(spark):
    docs_df = make_corpus_df(spark, "documents", [(1, "some words")])
    assert rows(decontaminate(docs_df, make_corpus_df(spark, "benchmark", []))) == rows(
        docs_df
    )


@pytest.mark.parametrize(
    "text",
    [make_distinct_words("a", 100_000), "again " * 100_000],
    ids=["varied", "repetitive"],
)
def test_matches_very_long_benchmark_item_in_full(spark, text):
    docs_df = make_corpus_df(spark, "documents", [(1, f"x {text} y")])
    overlap_df = with_benchmark_overlap(
        docs_df, make_corpus_df(spark, "benchmark", [(1, text)])
    )
    assert rows(overlap_df.select("n_hit", "longest_match")) == [
        (100_000, {"words": 100_000, "start": 1})
    ]
