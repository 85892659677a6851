"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words, and binary-searches it for
every suffix of every benchmark item. This finds all matching word sequences and the longest exact match in each
document. If the benchmark fits in one block, the corpus is scanned once and never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sparkmarts.llm import arrays
from sparkmarts.llm.columns import (
    SPANS_TYPE,
    merge_spans,
    count_span_words,
    unique_column_name,
    text_key,
)
from sparkmarts.llm.sieve import split_by_bloom_filter
from sparkmarts.llm.suffixes import SuffixArray, SuffixSearch
from sparkmarts.llm.words import NOT_ALPHANUMERIC, Words
from sparkmarts.operators.aggregates import union_all
from sparkmarts.operators.reshape import with_column_evaluated_once
from sparkmarts.workspace import Intermediates, materialize

_PAIR_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class DecontaminationConfig:
    """Contamination thresholds and memory limits.

    Attributes:
        window: minimum match length in words. Shorter items must match in full.
        one_in: a document is contaminated if matches cover at least ``1 / one_in`` of its words.
        shard_bytes: bytes of training text indexed per suffix array.
        block_bytes: bytes of benchmark text broadcast at a time. A larger benchmark takes one pass per block.
    """

    window: int = 13
    one_in: int = 20
    shard_bytes: int = arrays.CHUNK_BYTES
    block_bytes: int = 4 * 1024 * 1024


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add columns describing how each row's ``text`` overlaps the (``item_id``, ``text``) items of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lowercased. Added columns:

    * ``n_words``: the document's word count.
    * ``hit_spans`` and ``n_hit``: the half-open ranges of matched words, and the number of words they cover.
    * ``item_ids``: distinct matching item ids, ascending. An item with a null id produces hits but is not listed.
    * ``longest_match``: its length in ``words`` and its ``start``; the earliest on ties, or null if no match qualifies.
    * ``contaminated``: whether the overlap meets the configured threshold.

    A document or item without words matches nothing, and an empty benchmark flags no documents.
    """
    matches_col = unique_column_name(docs, "found")
    annotated_docs = _with_matches(docs, benchmark, config, matches_col)
    matches = col(matches_col)
    return annotated_docs.withColumns(
        {
            "n_words": matches["n_words"],
            "hit_spans": matches["spans"],
            "n_hit": count_span_words(matches["spans"]),
            "item_ids": sort_array(array_distinct(array_compact(matches["item_ids"]))),
            "longest_match": when(matches["longest"]["words"] > 0, matches["longest"]),
            "contaminated": _is_contaminated(matches, config),
        }
    ).drop(matches_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`with_benchmark_overlap` flags as contaminated, leaving the rest unchanged."""
    matches_col = unique_column_name(docs, "found")
    return (
        _with_matches(docs, benchmark, config, matches_col)
        .filter(~_is_contaminated(col(matches_col), config))
        .drop(matches_col)
    )


def _is_contaminated(matches: Column, config: DecontaminationConfig) -> Column:
    matched_word_count = count_span_words(matches["spans"])
    return (matched_word_count > 0) & (
        config.one_in * matched_word_count >= matches["n_words"]
    )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig,
    output_col: str,
) -> DataFrame:
    arrays.set_default_arrow_batch_size(docs.sparkSession)
    items = benchmark.select("item_id", "text").distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    block_count = math.ceil(total_bytes / config.block_bytes)
    first_block, *other_blocks = (
        items.filter(pmod(xxhash64("*"), lit(block_count)) == i)
        for i in range(block_count)
    )

    first_matches = _match_block(first_block, config)
    if not other_blocks:
        return with_column_evaluated_once(docs, output_col, first_matches)

    hits = _search_blocks(docs, other_blocks, config)
    hits_col = unique_column_name(docs, "more")
    candidates, non_candidates = (
        with_column_evaluated_once(df, output_col, first_matches)
        for df in split_by_bloom_filter(docs, hits)
    )
    join_condition = col("doc_id").eqNullSafe(col(hits_col)["doc_id"]) & (
        xxhash64("text") == col(hits_col)["text_key"]
    )
    joined = candidates.join(
        hits.select(struct("*").alias(hits_col)), join_condition, "left"
    )
    all_matches = coalesce(
        aggregate(col(hits_col)["findings"], col(output_col), _merge_matches),
        output_col,
    )
    return (
        joined.withColumn(output_col, all_matches).drop(hits_col).union(non_candidates)
    )


def _search_blocks(
    docs: DataFrame, blocks: Sequence[DataFrame], config: DecontaminationConfig
) -> DataFrame:
    """Collect per-block matches into ``findings`` for each matching document, broadcasting one block at a time."""
    texts = docs.select("doc_id", text_key(docs).alias("text_key"), "text")
    with Intermediates(docs.sparkSession, "benchmark") as intermediates:
        block_results = (
            with_column_evaluated_once(
                texts, "found", _match_block(block, config)
            ).drop("text")
            for block in blocks
        )
        hits = union_all(
            [
                intermediates.materialize(df.filter(size("found.spans") > 0))
                for df in block_results
            ]
        )
        return materialize(
            hits.groupBy("doc_id", "text_key").agg(
                collect_set("found").alias("findings")
            ),
            "hits",
        )


def _merge_matches(earlier: Column, later: Column) -> Column:
    def sort_key(matches: Column) -> Column:
        return array(matches["longest"]["words"], -matches["longest"]["start"])

    return struct(
        earlier["n_words"].alias("n_words"),
        merge_spans(concat(earlier["spans"], later["spans"])).alias("spans"),
        concat(earlier["item_ids"], later["item_ids"]).alias("item_ids"),
        when(sort_key(later) > sort_key(earlier), later["longest"])
        .otherwise(earlier["longest"])
        .alias("longest"),
    )


def _match_block(block: DataFrame, config: DecontaminationConfig) -> Column:
    """Broadcast one block of benchmark items and return its matches against the ``text`` column."""
    broadcast_block = block.sparkSession.sparkContext.broadcast(block.toArrow())
    id_type = block.schema["item_id"].dataType.simpleString()

    @arrow_udf(
        f"n_words bigint, spans {SPANS_TYPE}, item_ids array<{id_type}>, longest struct<words:int,start:int>"
    )
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids = broadcast_block.value["item_id"].combine_chunks()
        items = _words(broadcast_block.value["text"].combine_chunks())
        for texts in batches:
            yield arrays.map_chunks(
                partial(_search_shard, item_ids, items, config.window),
                texts,
                config.shard_bytes,
            )

    return search_shards("text")


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _search_shard(
    item_ids: pa.Array, items: Words, window: int, texts: pa.Array
) -> pa.Array:
    words = _words(texts)
    index = SuffixArray(words)
    search = SuffixSearch(index, items)
    min_lengths = np.minimum(items.counts, window)[search.query_at]
    suffixes = np.flatnonzero(search.lengths >= min_lengths)
    lengths, bounds = search.anywhere(suffixes, min_lengths[suffixes])
    is_match = lengths == min_lengths[suffixes]

    # Many suffixes may start with the same window, so deduplicate windows before listing their occurrences.
    (low, high, width), suffix_windows = np.unique(
        np.vstack([bounds, lengths])[:, is_match], axis=1, return_inverse=True
    )
    positions = index.order[arrays.ranges(low, high - low)]
    windows = np.repeat(np.arange(len(low)), high - low)
    starts, ends = arrays.mask_to_intervals(
        arrays.covered(positions, positions + width[windows], len(index))
    )
    offsets = index.starts[index.text_at[starts]]
    spans = arrays.build_struct_array(
        start=(starts - offsets).astype(np.int32), end=(ends - offsets).astype(np.int32)
    )

    longest = np.zeros(len(index), np.int32)
    text_item_pairs = [np.zeros((2, 0), np.int64)]
    for text_indices, suffix_batch in _iter_candidate_pairs(
        suffixes[is_match],
        suffix_windows,
        *_distinct_pairs(windows, index.text_at[positions]),
    ):
        text_item_pairs.append(
            _distinct_pairs(text_indices, search.query_at[suffix_batch])
        )
        _update_longest_matches(longest, search, text_indices, suffix_batch)
    text_indices, item_indices = _distinct_pairs(*np.hstack(text_item_pairs))
    max_lengths = np.maximum.reduceat(longest, index.starts[:-1])
    longest_starts = np.flatnonzero(longest == max_lengths[index.text_at])
    earliest_starts = (
        longest_starts[np.searchsorted(longest_starts, index.starts[:-1])]
        - index.starts[:-1]
    )
    return arrays.build_struct_array(
        n_words=words.counts,
        spans=arrays.build_list_array(index.text_at[starts], spans, len(texts)),
        item_ids=arrays.build_list_array(
            text_indices, item_ids.take(item_indices), len(texts)
        ),
        longest=arrays.build_struct_array(
            words=max_lengths, start=earliest_starts.astype(np.int32)
        ),
    )


def _distinct_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.array(np.divmod(np.unique(first << 32 | second), 1 << 32))


def _iter_candidate_pairs(
    suffixes: np.ndarray,
    suffix_windows: np.ndarray,
    windows: np.ndarray,
    texts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (text, suffix) pairs where the text contains the suffix's first window."""
    starts, stops = np.searchsorted(windows, [suffix_windows, suffix_windows + 1])
    for batch in arrays.slice_by_weight(sizes := stops - starts, _PAIR_BATCH_SIZE):
        yield texts[arrays.ranges(starts[batch], sizes[batch])], np.repeat(
            suffixes[batch], sizes[batch]
        )


def _update_longest_matches(
    longest: np.ndarray, search: SuffixSearch, texts: np.ndarray, suffixes: np.ndarray
) -> None:
    """Update the maximum lengths in ``longest`` in place, at the start positions of each text's longest matches."""
    lengths, bounds = search.within(texts, suffixes)
    max_lengths = np.zeros(texts.max() + 1, np.int64)
    np.maximum.at(max_lengths, texts, lengths)
    low, high, lengths = np.unique(
        np.vstack([bounds, lengths])[:, lengths == max_lengths[texts]], axis=1
    )
    np.maximum.at(
        longest,
        search.order_by_text[arrays.ranges(low, high - low)],
        np.repeat(lengths, high - low),
    )
