"""Test substring deduplication against a brute-force reference that indexes every sliding window."""

import random
from collections import Counter

import pytest

from sparkmarts.llm.substrings import (
    SubstringDedupConfig,
    cut_duplicate_spans,
    drop_repeated_passages,
    duplicate_spans,
)
from tests.comparing import rows
from tests.llm import by_hand
from tests.llm.corpora import make_corpus_df, make_distinct_words, random_text


def assert_matches_reference(spark, docs, config):
    deduped_df = cut_duplicate_spans(
        make_corpus_df(spark, "documents", docs), config
    ).select("doc_id", "text", "n_removed")
    expected_words = by_hand.deduplicate_words(docs, config.min_words)
    expected = [
        (doc_id, *words, len(text.split()) - len(words))
        for (doc_id, text), words in zip(docs, expected_words)
    ]
    assert Counter(
        (doc_id, *text.split(), n_removed)
        for doc_id, text, n_removed in rows(deduped_df)
    ) == Counter(expected)


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupConfig(6, 2, 30),
        SubstringDedupConfig(9, 4, 10**6),
        SubstringDedupConfig(1, 12, 1),
    ],
)
def test_small_vocabulary_texts_match_reference(spark, no_broadcast, search):
    rng = random.Random(search.min_words)
    docs = [
        (rng.randrange(150), random_text(rng, rng.randrange(60), 3)) for _ in range(200)
    ]
    assert_matches_reference(spark, docs, search)


def test_block_splitting_matches_reference_for_frequent_passages_and_near_duplicates(
    spark, no_broadcast
):
    rng = random.Random(2)
    line = make_distinct_words("line", 30)
    passage = make_distinct_words("hot", 60)
    original = make_distinct_words("copy", 200).split()
    suffixes = [random_text(rng, 40) for _ in range(60)]
    texts = [
        f"{random_text(rng, 30)} {line} {rng.choice(suffixes)}" for _ in range(150)
    ]
    texts += [
        f"{random_text(rng, 10)} {passage} {random_text(rng, 10)}" for _ in range(150)
    ]
    texts += [
        " ".join(word if rng.random() > 0.02 else "edit" for word in original)
        for _ in range(150)
    ]
    rng.shuffle(texts)
    assert_matches_reference(
        spark,
        list(enumerate(texts + texts[:50])),
        SubstringDedupConfig(block_words=500),
    )


def test_minimum_duplicate_span_is_fifty_words(spark):
    docs = [
        (1, make_distinct_words("a", 120)),
        (2, f"{make_distinct_words('a', 49)} y"),
        (3, f"x {make_distinct_words('a', 50, 9)}"),
    ]
    spans_df = duplicate_spans(make_corpus_df(spark, "documents", docs))
    assert rows(spans_df.select("doc_id", "spans")) == [(3, [{"start": 1, "end": 51}])]


def test_preserves_whitespace_and_drops_only_fully_duplicated_rows(spark):
    passage = make_distinct_words("a", 50)
    unchanged = [(1, f" {passage}\n{passage} "), (4, None), (5, " "), (None, passage)]
    duplicates = [(2, f"Title\n\n{passage}\n  Last\tline\n"), (3, f" {passage}")]
    docs_df = make_corpus_df(spark, "documents", unchanged + duplicates)
    deduped_df = drop_repeated_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(rows(deduped_df.select("doc_id", "text"))) == Counter(
        [*unchanged, (2, "Title\n\nLast\tline\n")]
    )
