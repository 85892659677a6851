"""Exact substring deduplication: remove long passages found in earlier documents using relative Lempel-Ziv parsing.

The corpus serves as its own reference. Documents are greedily factorized against indexed reference blocks, and long
factors are the duplicate spans. An anchor index prunes the majority of blocks, which cannot yield a long factor:

1. Each window of ``min_words`` words has an *anchor* (a minimizer): the minimum hash of its n-grams. Identical
   windows have the same anchor and adjacent windows usually share one, so the index is much smaller than the text.
2. An anchor's *home* is the first document that contains it. A window is unique if no other document has its anchor.
3. Passages with the same home form one reference block, which therefore contains every occurrence of its windows.
   The block is indexed and its passages are factorized against it. This step compares actual words, never hashes.

Oversized blocks are salted into parts, with the home document's passages replicated to each part. Windows left
unmatched within a part are processed again with whole-window hashes as anchors. Each home is then the first document
that contains that exact window, so splitting can no longer cause missed matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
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
from sparkmarts.llm.factoring import ReferenceBlock
from sparkmarts.llm.sieve import split_by_bloom_filter
from sparkmarts.llm.suffixes import SuffixArray
from sparkmarts.llm.words import Words
from sparkmarts.operators.reshape import with_column_evaluated_once
from sparkmarts.workspace import Intermediates, materialize

# An excerpt is a substring of a document's ``text`` that begins at word offset ``start``.
_EXCERPT_KEY = ["doc_id", "text_key", "start"]
_EXCERPT_SCHEMA = "doc_id bigint, text_key bigint, start int"
# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication. Only ``min_words`` affects results; the others tune performance.

    Attributes:
        min_words: minimum duplicate length in words, which is also the window size.
        anchor_words: length of the hashed n-grams. Longer n-grams give fewer chance matches but more anchors.
        block_words: a reference block is split if its word count exceeds both this and four times that of its home
            passages.
    """

    min_words: int = 50
    anchor_words: int = 12
    block_words: int = 25_000


def duplicate_spans(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Find the sorted, half-open word ``spans`` covered by windows that also occur under a smaller integer ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Returns one row per (``doc_id``, ``text_key``) with at
    least one span. Duplicates within a document or between rows with the same id are ignored, as are rows with a
    null id.
    """
    arrays.set_default_arrow_batch_size(docs.sparkSession)
    excerpts = docs.select(
        col("doc_id").cast("bigint"),
        text_key(docs).alias("text_key"),
        lit(0).alias("start"),
        "text",
    ).dropna()
    anchor_words = min(search.anchor_words, search.min_words)
    matches = []
    with Intermediates(docs.sparkSession, "substrings") as intermediates:
        while True:
            passages = _find_shared_passages(
                excerpts, anchor_words, search.min_words, intermediates
            )
            parsed = intermediates.materialize(
                _factorize_blocks(
                    _partition_into_blocks(passages, search, intermediates),
                    search.min_words,
                )
            )
            matches.append(parsed.filter(isnull("text")))
            excerpts, anchor_words = (
                parsed.filter(isnotnull("text")).drop("end"),
                search.min_words,
            )
            if excerpts.isEmpty():
                break
        by_document = reduce(DataFrame.union, matches).groupBy("doc_id", "text_key")
        spans = by_document.agg(
            merge_spans(collect_list(struct("start", "end"))).alias("spans")
        )
        return materialize(spans, "duplicate_spans")


def cut_duplicate_spans(
    docs: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove the :func:`duplicate_spans` from each row's ``text``, and add ``removed_spans`` and ``n_removed``.

    Each span is removed with its trailing whitespace. Other text and null values are unchanged. No rows are dropped.
    """
    deduplicated = _deduplicate_substrings(
        docs, search, spans_col := unique_column_name(docs, "spans")
    )
    removed = coalesce(spans_col, array().cast(SPANS_TYPE))
    return deduplicated.withColumns(
        {"removed_spans": removed, "n_removed": count_span_words(removed)}
    ).drop(spans_col)


def drop_repeated_passages(
    docs: DataFrame,
    search: SubstringDedupConfig = SubstringDedupConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Like :func:`cut_duplicate_spans`, but add no columns and drop rows whose words were all removed.

    For modified rows, the existing ``length_column`` is updated to the new character count.
    """
    deduplicated = _deduplicate_substrings(
        docs, search, spans_col := unique_column_name(docs, "spans")
    )
    if length_column:
        deduplicated = deduplicated.withColumn(
            length_column,
            when(isnull(spans_col), deduplicated[length_column]).otherwise(
                length("text")
            ),
        )
    return deduplicated.filter(isnull(spans_col) | col("text").rlike(r"\S")).drop(
        spans_col
    )


def _deduplicate_substrings(
    docs: DataFrame, search: SubstringDedupConfig, spans_col: str
) -> DataFrame:
    """Remove duplicate spans from ``text`` and record them in ``spans_col``, which is null for unmodified rows."""
    spans = duplicate_spans(docs, search)
    span_row = col(spans_col)
    candidates, unaffected = split_by_bloom_filter(docs, spans)
    join_condition = (col("doc_id") == span_row["doc_id"]) & (
        text_key(candidates) == span_row["text_key"]
    )
    joined = candidates.join(
        spans.select(struct("*").alias(spans_col)), join_condition, "left"
    )
    affected_text = when(span_row.isNotNull(), col("text"))
    remaining_text = coalesce(
        arrow_udf(_remove_spans, "string")(affected_text, span_row["spans"]), "text"
    )
    deduplicated = with_column_evaluated_once(
        joined, "text", remaining_text
    ).withColumn(spans_col, span_row["spans"])
    return deduplicated.union(unaffected.withColumn(spans_col, lit(None)))


def _find_shared_passages(
    excerpts: DataFrame, anchor_words: int, min_words: int, intermediates: Intermediates
) -> DataFrame:
    """Find maximal passages whose window anchors occur in multiple documents and have the same ``home``."""
    anchor_fn = partial(_compute_anchors, anchor_words, min_words)
    anchors = intermediates.materialize(
        excerpts.mapInArrow(
            anchor_fn, f"{_EXCERPT_SCHEMA}, first int, windows int, anchor bigint"
        )
    )
    doc_id_bounds = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("home"), F.max("doc_id").alias("last")
    )
    shared_anchors = intermediates.materialize(
        doc_id_bounds.filter(col("home") < col("last")).drop("last")
    )
    # A single string key lets the deduplication and the join share one shuffle of the text.
    join_key = concat_ws(" ", *_EXCERPT_KEY).alias("key")
    sorted_runs = sort_array(collect_set(struct("first", "windows", "home")))
    shared_runs = intermediates.materialize(
        anchors.join(shared_anchors, "anchor")
        .groupBy("doc_id", join_key)
        .agg(sorted_runs.alias("claims"))
    )
    candidates, _ = split_by_bloom_filter(excerpts, shared_runs)
    joined = (
        candidates.select("*", join_key)
        .dropDuplicates(["key"])
        .join(shared_runs.drop("doc_id"), "key")
    )
    schema = f"{_EXCERPT_SCHEMA}, words int, home bigint, text string"
    return intermediates.materialize(
        joined.mapInArrow(partial(_extract_passages, min_words), schema)
    )


def _partition_into_blocks(
    passages: DataFrame, search: SubstringDedupConfig, intermediates: Intermediates
) -> DataFrame:
    is_home_doc = col("doc_id") == col("home")
    capacity = greatest(
        lit(search.block_words), 4 * F.sum(when(is_home_doc, col("words")))
    )
    oversized = (
        passages.groupBy("home")
        .agg(ceil(F.sum("words") / capacity).alias("parts"))
        .filter(col("parts") > 1)
    )
    num_parts = coalesce("parts", lit(1))
    salts = when(is_home_doc, sequence(lit(0), num_parts - 1)).otherwise(
        array(pmod(xxhash64(*_EXCERPT_KEY), num_parts))
    )
    salted = passages.join(
        intermediates.materialize(oversized), "home", "left"
    ).withColumn("part", explode(salts))
    blocks = salted.select(
        *_EXCERPT_KEY,
        "text",
        xxhash64("home", "part").alias("block"),
        ((num_parts > 1) & ~is_home_doc).alias("partial"),
    )
    return blocks.repartition("block").sortWithinPartitions("block")


def _factorize_blocks(blocks: DataFrame, min_words: int) -> DataFrame:
    """Return duplicate spans (null ``text``) and unmatched excerpts from split blocks (non-null ``text``)."""

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Small blocks share an index. This cannot cause false positives because every passage is actual document text.
        for block in arrays.rebatch_by_group(batches, "block", arrays.CHUNK_BYTES):
            yield from _factorize_block(block, min_words)

    return blocks.mapInArrow(
        factorize_partition, f"{_EXCERPT_SCHEMA}, end int, text string"
    )


def _factorize_block(block: pa.RecordBatch, min_words: int) -> Iterator[pa.RecordBatch]:
    words = Words.of(block["text"])
    index = SuffixArray(words)
    starts, ends = ReferenceBlock(index, block["doc_id"].to_numpy()).long_matches(
        min_words
    )

    def build_span_batch(
        first: np.ndarray, stop: np.ndarray, with_text: bool
    ) -> pa.RecordBatch:
        rows = index.text_at[first]
        text = (
            words.excerpts(first - rows, stop - rows)
            if with_text
            else pa.nulls(len(rows), pa.string())
        )
        keys = _keys(block, rows, first - index.starts[rows])
        return pa.record_batch(
            keys
            | {"end": (keys["start"] + stop - first).astype(np.int32), "text": text}
        )

    yield build_span_batch(
        *arrays.mask_to_intervals(arrays.covered(starts, ends, len(index))),
        with_text=False,
    )

    partial_rows = np.flatnonzero(block["partial"].to_numpy(zero_copy_only=False))
    window_mask = arrays.covered(
        index.starts[partial_rows],
        index.starts[partial_rows + 1] - min_words,
        len(index),
    )
    first, stop = arrays.mask_to_intervals(
        window_mask & ~arrays.covered(starts, ends - min_words + 1, len(index))
    )
    yield build_span_batch(first, stop + min_words - 1, with_text=True)


def _compute_anchors(
    anchor_words: int, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of ``windows`` consecutive windows sharing an ``anchor``, at excerpt word offset ``first``."""
    for excerpts, words in _tokenize_batches(batches):
        window_counts = np.maximum(words.counts - min_words + 1, 0)
        if not window_counts.any():
            continue
        min_hashes = _sliding_minimum(
            _ngram_hashes(words, anchor_words), min_words - anchor_words + 1
        )
        window_starts = arrays.ranges(words.offsets[:-1], window_counts)
        rows = arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(window_counts))
        run_starts = np.flatnonzero(
            arrays.changes(min_hashes[window_starts]) | arrays.changes(rows)
        )
        anchor_columns = {
            "first": (
                window_starts[run_starts] - words.offsets[rows[run_starts]]
            ).astype(np.int32),
            "windows": np.diff(run_starts, append=len(window_starts)).astype(np.int32),
            "anchor": min_hashes[window_starts[run_starts]].view(np.int64),
        }
        yield pa.record_batch(_keys(excerpts, rows[run_starts], 0) | anchor_columns)


def _ngram_hashes(words: Words, ngram_size: int) -> np.ndarray:
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _NGRAM_HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_passages(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the window runs listed in ``claims`` as passages, merging adjacent runs with the same home."""
    for excerpts, words in _tokenize_batches(batches):
        rows = pc.list_parent_indices(excerpts["claims"]).to_numpy()
        first, window_counts, home = (
            field.to_numpy() for field in excerpts["claims"].flatten().flatten()
        )
        is_start = (
            arrays.changes(rows)
            | arrays.changes(home)
            | (first != np.roll(first + window_counts, 1))
        )
        stop = (first + window_counts)[np.roll(is_start, -1)] + min_words - 1
        rows, first = rows[is_start], first[is_start]
        text = words.excerpts(words.offsets[rows] + first, words.offsets[rows] + stop)
        yield pa.record_batch(
            _keys(excerpts, rows, first)
            | {"words": stop - first, "home": home[is_start], "text": text}
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for chunk in arrays.text_chunks(batch["text"]):
            yield batch[chunk], Words.of(batch["text"][chunk])


def _keys(
    excerpts: pa.RecordBatch, rows: np.ndarray, word_offset: np.ndarray | int
) -> dict:
    """Return the excerpt key columns for ``rows``, with ``start`` advanced by ``word_offset``."""
    start = (excerpts["start"].to_numpy()[rows] + word_offset).astype(np.int32)
    return {
        "doc_id": excerpts["doc_id"].take(rows),
        "text_key": excerpts["text_key"].take(rows),
        "start": start,
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_in_chunk(texts[chunk], spans[chunk])
            for chunk in arrays.text_chunks(texts)
        ]
    )


def _remove_spans_in_chunk(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    text_offsets = arrays.to_byte_buffer(texts)[1]
    rows = pc.list_parent_indices(spans).to_numpy()
    first, stop = (
        words.offsets[rows] + field.to_numpy() for field in spans.flatten().flatten()
    )
    starts = words.starts[first]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[stop], text_offsets[rows + 1]
    )
    offset_shifts = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(rows, np.arange(len(text_offsets)))
    ]
    remaining = arrays.build_binary_array(
        words.data[~arrays.covered(starts, ends, len(words.data))],
        text_offsets - offset_shifts,
    )
    return pc.if_else(texts.is_valid(), remaining.view(pa.string()), None)
