"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming radius if and only if their Hamming balls of half that radius intersect.
Each distinct fingerprint therefore emits every *variant* in its ball, and fingerprints that share one are linked.

A ball of radius 2 has 2,081 variants, so the shuffle key is a variant's *cell*: its bits XOR-folded to a smaller
width. All of a fingerprint's variants in one cell are shuffled as a single row (137 rows per fingerprint at 16 bits)
and expanded by the receiving task. Flipping any bit changes the cell, which limits skew from large near-duplicate
clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    shiftrightunsigned,
    struct,
)

from sparkmarts.llm import arrays
from sparkmarts.llm.columns import integer_array, unique_column_name, text_key
from sparkmarts.llm.groups import with_group_representative
from sparkmarts.llm.sieve import split_by_bloom_filter
from sparkmarts.llm.words import Words
from sparkmarts.session import get_shuffle_partitions
from sparkmarts.workspace import Intermediates, materialize

_FINGERPRINT_BITS = 64
_CELL_WIDTHS = (16, 20, 24, 28, 32, 48, _FINGERPRINT_BITS)
_VARIANT_BATCH_SIZE = 250_000


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash fingerprinting and near-duplicate matching.

    Attributes:
        shingle_words: number of words per shingle.
        seed: seed for the XXH64 hash of each shingle.
        radius: maximum Hamming distance between linked fingerprints.
        cell_variants: maximum number of variants per cell, used to choose the cell width. Does not affect results.
    """

    shingle_words: int = 4
    seed: int = 42
    radius: int = 4
    cell_variants: int = 4_000_000


def fingerprint(text: Column | str, method: SimHash = SimHash()) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of its shingle hashes, counting duplicates.

    Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than one shingle is treated as a single
    shingle. Null or blank text has fingerprint zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return arrays.map_chunks(partial(_compute_fingerprints, method), texts)

    return simhash(text)


def link_similar_fingerprints(
    nodes: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Return (``source``, ``target``) edges between the distinct fingerprints in the ``node`` column.

    Every edge is unique and within the radius, and every pair within the radius is connected by a path. Fingerprints
    that collide on a variant are linked to one representative rather than pairwise.
    """
    ball = _select_hamming_ball(nodes, method)
    cell_changes = integer_array(ball.cell_changes.view(np.int64))
    by_node = nodes.select("node").repartition(
        num_partitions := get_shuffle_partitions(nodes.sparkSession), "node"
    )
    exploded = by_node.select(
        "node",
        _fold_to_cell(col("node"), ball.width).alias("own"),
        explode(cell_changes).alias("change"),
    )
    cells = exploded.select("node", col("own").bitwiseXOR(col("change")).alias("cell"))
    by_cell = cells.repartition(num_partitions, "cell").sortWithinPartitions("cell")
    return by_cell.mapInArrow(
        partial(_link_variant_collisions, ball), "source bigint, target bigint"
    )


def near_duplicate_groups(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Identical fingerprints share a component, so all null or blank texts form one group. Grouping depends only on
    text, not on ids. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    """
    with Intermediates(docs.sparkSession, "simhash") as intermediates:
        rows, nodes = _grouped_fingerprints(docs, method, intermediates)
        groups = rows.join(nodes, "node").selectExpr(
            "doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
        )
        return materialize(groups, "near_duplicates")


def drop_near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Deduplicate to exactly one unmodified row per :func:`near_duplicate_groups` group, keeping the smallest id."""
    key_col = unique_column_name(docs, "key")
    with Intermediates(docs.sparkSession, "simhash") as intermediates:
        rows, nodes = _grouped_fingerprints(docs, method, intermediates)
        duplicates = rows.join(nodes.filter("first != leader OR copies > 1"), "node")
        keep_flags = materialize(
            duplicates.selectExpr("doc_id", "key", "key = leader AS stays").distinct(),
            "fates",
        )
    candidates, unaffected = split_by_bloom_filter(docs, keep_flags)
    drop_keys = keep_flags.filter("NOT stays").select(
        col("key").cast("string").alias(key_col)
    )
    keyed = candidates.withColumn(key_col, _row_key(candidates).cast("string"))
    return unaffected.unionByName(
        keyed.dropDuplicates([key_col])
        .join(drop_keys, key_col, "left_anti")
        .drop(key_col)
    )


def _row_key(docs: DataFrame) -> Column:
    return struct(
        docs["doc_id"].isNull().alias("lacks_id"),
        docs["doc_id"],
        text_key(docs).alias("text_key"),
    )


def _grouped_fingerprints(
    docs: DataFrame, method: SimHash, intermediates: Intermediates
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and distinct fingerprints with their own and their group's minimum row key."""
    arrays.set_default_arrow_batch_size(docs.sparkSession)
    node = fingerprint("text", method).alias("node")
    rows = intermediates.materialize(
        docs.select("doc_id", _row_key(docs).alias("key"), node)
    )
    nodes = intermediates.materialize(
        rows.groupBy("node").agg(
            F.min("key").alias("first"), count("*").alias("copies")
        )
    )
    return rows, with_group_representative(
        nodes, link_similar_fingerprints(nodes, method), intermediates
    )


def _compute_fingerprints(method: SimHash, texts: pa.Array) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    word_buffer, offsets = arrays.to_byte_buffer(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    lengths = np.minimum(words.counts, method.shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    start_words = arrays.ranges(words.offsets[:-1], counts)
    shingles = zip(
        offsets[start_words].tolist(),
        (offsets[start_words + np.repeat(lengths, counts)] - 1).tolist(),
    )
    data = word_buffer.tobytes()
    digest = xxhash.xxh64_intdigest
    seed = method.seed
    hashes = np.array(
        [digest(data[start:end], seed) for start, end in shingles], np.uint64
    )

    shingle_offsets = arrays.lengths_to_offsets(counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(_FINGERPRINT_BITS, dtype=np.uint64):
        bit_counts = arrays.segment_sums(
            (hashes >> bit & 1).view(np.int64), shingle_offsets
        )
        fingerprints |= (2 * bit_counts > counts).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


class _HammingBall:
    """All masks that flip up to ``ceil(radius / 2)`` bits, grouped by how they change a ``width``-bit cell."""

    def __init__(self, radius: int, width: int) -> None:
        self.radius, self.width = radius, width
        sizes = range((radius + 1) // 2 + 1)
        flips = [
            sum(1 << bit for bit in bits)
            for size in sizes
            for bits in combinations(range(_FINGERPRINT_BITS), size)
        ]
        flips = np.array(flips, np.uint64)
        self.flips = flips[np.argsort(self.cell(flips))]
        self.cell_changes, self._starts, self._counts = np.unique(
            self.cell(self.flips), return_index=True, return_counts=True
        )

    def cell(self, values: np.ndarray) -> np.ndarray:
        folded = reduce(
            np.bitwise_xor,
            (values >> shift for shift in range(0, _FINGERPRINT_BITS, self.width)),
        )
        return folded & ((1 << self.width) - 1)

    def variants(
        self, fingerprints: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the variants of each (fingerprint, cell) pair and the fingerprint each variant originated from."""
        change_index = np.searchsorted(
            self.cell_changes, cells ^ self.cell(fingerprints)
        )
        origins = np.repeat(fingerprints, self._counts[change_index])
        return (
            origins
            ^ self.flips[
                arrays.ranges(self._starts[change_index], self._counts[change_index])
            ],
            origins,
        )

    def meeting_point(self, smaller: np.ndarray, larger: np.ndarray) -> np.ndarray:
        """Return a close pair's canonical shared variant: ``smaller`` with its lowest differing bits flipped."""
        remaining_diff = smaller ^ larger
        for _ in range(self.radius // 2):
            remaining_diff &= remaining_diff - 1
        return larger ^ remaining_diff


def _fold_to_cell(value: Column, width: int) -> Column:
    folded = value
    for shift in range(width, _FINGERPRINT_BITS, width):
        folded = folded.bitwiseXOR(shiftrightunsigned(value, shift))
    return folded.bitwiseAND((1 << width) - 1) if width < _FINGERPRINT_BITS else folded


def _select_hamming_ball(nodes: DataFrame, method: SimHash) -> _HammingBall:
    """Return the ball with the smallest cell width that satisfies ``cell_variants``, falling back to the largest.

    The number of variants per cell is bounded by the ball size times the largest fingerprint count of any cell.
    """
    for width in _CELL_WIDTHS:
        ball = _HammingBall(method.radius, width)
        max_cell_size = (
            nodes.groupBy(_fold_to_cell(col("node"), width))
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
        if max_cell_size * len(ball.flips) <= method.cell_variants:
            break
    return ball


def _link_variant_collisions(
    ball: _HammingBall, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link fingerprints that share a variant to the smallest one within ``radius // 2`` bits of that variant.

    A pair can share several variants but is emitted only for the canonical one. If a smaller fingerprint is the
    representative for that variant, it is within the radius of both, so by induction the pair is still connected.
    """
    row_bytes = 16
    chunk_bytes = (
        row_bytes * _VARIANT_BATCH_SIZE * len(ball.cell_changes) // len(ball.flips)
    )
    for batch in arrays.rebatch_by_group(batches, "cell", chunk_bytes):
        variants, origins = ball.variants(
            *(column.to_numpy().view(np.uint64) for column in batch.columns)
        )
        order = np.argsort(variants)
        is_group_start = arrays.changes(variants[order])
        collisions = order[~(is_group_start & np.roll(is_group_start, -1))]
        if not len(collisions):
            continue
        variants = variants[collisions]
        origins = origins[collisions]
        is_group_start = arrays.changes(variants)
        eligible = np.where(
            np.bitwise_count(variants ^ origins) <= ball.radius // 2,
            origins,
            np.iinfo(np.uint64).max,
        )
        min_origins = np.minimum.reduceat(eligible, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        is_canonical = (min_origins < origins) & (
            ball.meeting_point(min_origins, origins) == variants
        )
        is_edge = is_canonical & (
            np.bitwise_count(min_origins ^ origins) <= ball.radius
        )
        yield pa.record_batch(
            {
                "source": min_origins[is_edge].view(np.int64),
                "target": origins[is_edge].view(np.int64),
            }
        )
