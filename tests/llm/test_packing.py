"""Test tokenization against the reference tokenizer, and sequence packing against its invariants and bounds."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkmarts.llm import queries
from sparkmarts.llm.datasets import TOKENIZER, vocabulary_file
from sparkmarts.llm.packing import assemble_sequences, choose_patterns, pack_chunks
from sparkmarts.llm.tokens import tokenize_into_chunks
from tests.building import make_df
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import make_corpus_df, read_rows


def encode_texts(texts, tokenizer_name=TOKENIZER):
    encodings = Tokenizer.from_file(vocabulary_file(tokenizer_name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def reference_pieces(docs):
    """Split (id, text) rows into token chunks and return a Counter of (doc_id, piece, start, length, checksum)."""
    chunks = Counter()
    for (doc_id, _), token_ids in zip(docs, encode_texts([text for _, text in docs])):
        ends = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks[
                doc_id,
                chunk_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end].tobytes()),
            ] += 1
    return chunks


def validate_and_count_sequences(packed_df, capacity=1024):
    """Assert that every sequence is contiguous and within capacity, then return the number of sequences."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*chunks) for chunks in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)


def best_fit_decreasing(lengths, capacity):
    bin_free_space = []
    for length in sorted(lengths, reverse=True):
        if (
            free := min(
                (free for free in bin_free_space if free >= length), default=capacity
            )
        ) < capacity:
            bin_free_space.remove(free)
        bin_free_space.append(free - length)
    return len(bin_free_space)


def test_packs_all_chunks_at_least_as_tightly_as_best_fit(spark, corpus):
    packed_df = queries.packed_pieces(spark, corpus)
    expected = reference_pieces(read_rows(corpus, "documents", "doc_id", "text"))
    assert Counter(rows(packed_df.drop("sequence_id", "offset"))) == expected
    assert validate_and_count_sequences(packed_df) <= best_fit_decreasing(
        [chunk[3] for chunk in expected.elements()], 1024
    )


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_across_unicode_scripts(spark, name):
    rng = random.Random(6)
    parts = [
        "a",
        "é",
        "я",
        "7",
        "'s",
        "'",
        ".",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\u0085",
        " ",
        " ",
        "語",
    ]
    texts = [
        "".join(rng.choices([*parts, "<|endoftext|>"], k=rng.randrange(25)))
        for _ in range(3000)
    ]
    characters = map(chr, (*range(0xD800), *range(0xE000, 0x20000)))
    texts += [
        "".join(f"{char}'s\n\n{char}x" for char in batch)
        for batch in batched(characters, 512)
    ] + [" " * 1_100_000]
    chunks_df = tokenize_into_chunks(
        make_corpus_df(spark, "documents", enumerate(texts)),
        vocabulary_file(name),
        10**7,
    )
    assert [ids for _, ids in sorted(rows(chunks_df.select("doc_id", "ids")))] == list(
        map(bytes, encode_texts(texts, name))
    )


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_patterns_cover_histogram_exactly_and_count_is_bounded(histogram):
    patterns = choose_patterns(histogram, 40)
    packed_counts = Counter()
    for pattern, repeats in patterns.items():
        assert repeats > 0 and 0 < sum(pattern) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in Counter(pattern).items()}
        )
    assert packed_counts == Counter(histogram) and len(patterns) <= 4 * len(histogram)


def test_exact_complements_beat_best_fit():
    lengths = [51, 27, 26, 23, 23] * 6 + [27] * 6 + [23] * 6
    assert (
        choose_patterns(Counter(lengths), 100).total()
        == sum(lengths) / 100
        < best_fit_decreasing(lengths, 100)
    )


@pytest.mark.parametrize("typical", [20, 100, 300])
def test_packing_is_near_optimal_for_long_tailed_lengths(typical):
    lengths = (
        np.random.default_rng(typical)
        .lognormal(math.log(typical), 1, 200_000)
        .astype(int)
        % 1024
        + 1
    )
    assert choose_patterns(
        Counter(lengths.tolist()), 1024
    ).total() <= 1.001 * math.ceil(lengths.sum() / 1024)


def test_packing_skewed_lengths_and_duplicates_is_independent_of_partitioning(
    spark, no_broadcast
):
    chunks_df = spark.range(6000).selectExpr(
        "id % 2000 AS doc_id", "IF(id % 2 = 0, 3, id % 10 + 1) AS length"
    )
    packed_df = pack_chunks(chunks_df, 10)
    assert validate_and_count_sequences(packed_df, 10) <= best_fit_decreasing(
        [row[1] for row in rows(chunks_df)], 10
    )
    assert_same_rows(chunks_df, packed_df)
    assert_same_rows(packed_df, pack_chunks(chunks_df.repartition(5), 10))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_chunks(make_df(spark, {"length": "bigint"}, [(5,), (length,)]), 10)


def test_documents_round_trip_through_assembled_sequences(spark):
    texts = ["one two three", None, "four", "five six", "seven eight nine ten"]
    chunks_df = tokenize_into_chunks(
        make_corpus_df(spark, "documents", enumerate(texts)),
        vocabulary_file(TOKENIZER),
        8,
    )
    restored = {}
    for _, length, token_ids, doc_ids, offsets in rows(
        assemble_sequences(pack_chunks(chunks_df, 8))
    ):
        restored |= {
            doc_id: token_ids[4 * start : 4 * end]
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], length])
        }
    assert restored == dict(enumerate(map(bytes, encode_texts(texts))))
