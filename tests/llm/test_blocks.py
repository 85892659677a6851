"""Tests for executor-side primitives: tokenization, rebatching, suffix arrays and factorization."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmarts.llm import arrays
from sparkmarts.llm.factoring import ReferenceBlock
from sparkmarts.llm.suffixes import SuffixArray
from sparkmarts.llm.words import WordCache, Words
from tests.llm import by_hand

REPETITIVE_TEXTS = st.lists(
    st.lists(st.sampled_from("ab"), max_size=30).map(" ".join), min_size=1, max_size=8
)


def build_suffix_array(texts):
    return SuffixArray(Words.of(pa.array(texts, pa.string())))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é \n\t\0"), min_size=2))
def test_tokenizes_sliced_array(texts):
    words = Words.of(pa.array(texts, pa.string())[1:])
    tokens = [word.decode() for word in words.values.to_pylist()]
    tokens_by_text = [
        tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert tokens_by_text == list(map(by_hand.spaced_words, texts[1:]))


@settings(deadline=None)
@given(REPETITIVE_TEXTS)
def test_suffixes_are_sorted(texts):
    index = build_suffix_array(texts)
    symbols = index.symbols.tolist()
    assert index.order.tolist() == sorted(
        range(len(index)), key=lambda start: symbols[start:]
    )
    assert index.rank[index.order].tolist() == list(range(len(index)))


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_TEXTS, st.integers(1, 7), st.randoms())
def test_long_matches_cover_exactly_the_ngrams_shared_with_earlier_documents(
    texts, ngram_size, rng
):
    ids = [rng.randrange(5) for _ in texts]
    index = build_suffix_array(texts)
    starts, ends = ReferenceBlock(index, np.array(ids)).long_matches(ngram_size)
    ngrams_by_doc = [by_hand.windows(text.split(), ngram_size) for text in texts]
    expected = {
        index.starts[row] + pos
        for row, doc_ngrams in enumerate(ngrams_by_doc)
        for pos, ngram in enumerate(doc_ngrams)
        if any(
            ngram in other_ngrams
            for other_id, other_ngrams in zip(ids, ngrams_by_doc)
            if other_id < ids[row]
        )
    }
    assert {
        pos
        for start, end in zip(starts, ends)
        for pos in range(start, end - ngram_size + 1)
    } == expected


def test_finds_match_spanning_greedy_factor_boundary():
    index = build_suffix_array(["x a b", "a b c d", "x a b c d"])
    block = ReferenceBlock(index, np.arange(3))
    base = index.starts[2]
    assert [
        (start - base, end - base)
        for start, end in zip(*block.factors())
        if start >= base
    ] == [(0, 3), (3, 5)]
    assert [
        (start - base, end - base) for start, end in zip(*block.long_matches(4))
    ] == [(1, 5)]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9), min_size=1).map(sorted),
    st.integers(1, 5),
    st.integers(1, 60),
)
def test_rebatch_keeps_groups_intact_and_exceeds_limit_only_for_single_group(
    keys, batch_rows, max_bytes
):
    batches = pa.table({"key": keys}).to_batches(batch_rows)
    chunks = [
        chunk["key"].to_pylist()
        for chunk in arrays.rebatch_by_group(iter(batches), "key", max_bytes)
    ]
    assert sum(chunks, []) == keys
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))
    assert all(8 * len(chunk) <= max_bytes or len(set(chunk)) == 1 for chunk in chunks)


def test_full_word_cache_recomputes_uncached_words():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return np.array(list(map(len, words.to_pylist())))

    cache = WordCache(compute_lengths, limit=10)
    for words in ([b"a", b"a"], [b"bb", b"a"], [b"bb"]):
        lengths, indices = cache.look_up(pa.array(words))
        assert lengths[indices].tolist() == list(map(len, words))
    assert cache_misses == [b"a", b"bb", b"bb"]
