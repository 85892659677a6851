"""Bin packing of document chunks into as few fixed-size training sequences as possible.

Chunks of equal length are interchangeable, so the packing is computed on the length histogram, which has at most
``capacity`` entries regardless of corpus size. The result is a set of *patterns* (chunk lengths that share a sequence)
with a sequence count for each. Chunks are then numbered within each length, and that row number determines their slot.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from sparkmarts.llm.columns import integer_array, unique_column_name
from sparkmarts.llm.tokens import SEQUENCE_TOKENS
from sparkmarts.session import get_shuffle_partitions
from sparkmarts.workspace import materialize

Pattern = tuple[int, ...]

_GROUPS_PER_PARTITION = 8


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``, packing without gaps up to ``capacity``.

    Raises ``ValueError`` if a ``length`` is null or outside 1 to ``capacity``. Duplicate rows each get their own slot.
    Rows of equal length are ordered by hash, so the assignment is deterministic across task retries.
    """
    spark = chunks.sparkSession
    hashed = materialize(
        chunks.select(struct("*").alias("row"), "length", xxhash64("*").alias("hash")),
        "pieces",
    )
    histogram = dict(hashed.groupBy("length").count().limit(capacity + 1).collect())
    placements = spark.createDataFrame(
        _build_placement_table(choose_patterns(histogram, capacity))
    )

    # Salt each length in proportion to its share of the rows to avoid skew when numbering them. This exceeds the
    # target number of groups by at most ``capacity``, regardless of corpus size.
    rows_per_group = max(
        1,
        sum(histogram.values())
        / (_GROUPS_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    num_salts = integer_array(
        math.ceil(histogram.get(length, 1) / rows_per_group)
        for length in range(capacity + 1)
    )
    hashed = hashed.withColumn(
        "salt", pmod("hash", num_salts[col("length").cast("int")])
    )
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    groups = (
        hashed.groupBy("length", "salt").count().withColumn("earlier", group_offset)
    )

    row_number = (
        col("earlier")
        + F.row_number().over(Window.partitionBy("length", "salt").orderBy("hash"))
        - 1
    )
    numbered = hashed.join(broadcast(groups), ["length", "salt"]).select(
        "row", "length", row_number.alias("number")
    )
    assigned = numbered.join(broadcast(placements), "length").filter(
        "number >= first_number AND number < next_number"
    )
    slot = struct(
        expr("first_sequence + (number - first_number) DIV copies").alias(
            "sequence_id"
        ),
        expr("first_offset + (number - first_number) % copies * length").alias(
            "offset"
        ),
    )
    slot_col = unique_column_name(chunks, "place")
    fields = {field: col(slot_col)[field] for field in ("sequence_id", "offset")}
    return (
        assigned.select("row.*", slot.alias(slot_col))
        .withColumns(fields)
        .drop(slot_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``length``, its ``ids`` as bytes, and per-chunk ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def choose_patterns(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern that pack ``histogram[length]`` chunks of each length.

    Starting with the longest chunks, the remaining capacity is filled exactly with one, two or three other chunks for
    as long as the inventory allows. Chunks with no exact complement are packed with best-fit decreasing.

    Pairs and triples consume short chunks, which a sparse histogram may need more in the best-fit pass. Packing a
    histogram is cheap, so every complement size limit is tried with both even-first and uneven-first splits.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    inventories = (
        _ChunkInventory(histogram, capacity, most, even_first)
        for most in (3, 2, 1)
        for even_first in (True, False)
    )
    return min(
        (
            _pack_exact_fits(inventory)
            + _pack_best_fit(inventory.remaining(), capacity)
            for inventory in inventories
        ),
        key=Counter.total,
    )


class _ChunkInventory:
    """Counts of unpacked chunks, with an index of how many ways one, two or three lengths add up to each total.

    Complements are limited to ``most`` chunks.
    """

    def __init__(
        self, histogram: Mapping[int, int], capacity: int, most: int, even_first: bool
    ) -> None:
        self.capacity = capacity
        self._most = most
        self._even_first = even_first
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(histogram)] = list(histogram.values())
        singles = np.minimum(self._counts, 1)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self._ways = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: capacity + 1],
        }

    def times(self, pattern: Pattern) -> int:
        """Return how many sequences of ``pattern`` can be built from the remaining chunks."""
        return int(
            min(
                self._counts[length] // copies
                for length, copies in Counter(pattern).items()
            )
        )

    def complement(self, prefix: Pattern) -> Pattern | None:
        """Return the fewest available lengths that extend ``prefix`` to exactly ``capacity``, or None if none do."""
        if not (gap := self.capacity - sum(prefix)):
            return ()
        candidates = (
            suffix
            for size in range(1, self._most + 1)
            for suffix in self._sums(gap, size)
        )
        return next(
            (suffix for suffix in candidates if self.times(prefix + suffix)), None
        )

    def take(self, pattern: Pattern) -> int:
        """Consume chunks for as many sequences of ``pattern`` as possible and return the number of sequences."""
        num_sequences = self.times(pattern)
        for length, copies in Counter(pattern).items():
            self._counts[length] -= num_sequences * copies
            if not self._counts[length]:
                self._unindex(length)
        return num_sequences

    def remaining(self) -> dict[int, int]:
        return {
            int(length): int(self._counts[length])
            for length in np.flatnonzero(self._counts)
        }

    def _sums(self, total: int, size: int) -> Iterator[Pattern]:
        """Yield tuples of ``size`` lengths that sum to ``total``, using lengths with at least one chunk remaining."""
        if not self._ways[size][total]:
            return
        if size == 1:
            yield (total,)
            return
        shortest = np.arange(1, total // size + 1)[:: -1 if self._even_first else 1]
        for length in shortest[
            (self._ways[1][shortest] > 0) & (self._ways[size - 1][total - shortest] > 0)
        ].tolist():
            yield from (
                (*others, length) for others in self._sums(total - length, size - 1)
            )

    def _unindex(self, length: int) -> None:
        """Remove an exhausted length from the index.

        The index holds the coefficients of P^n, where the polynomial P has one term per available length, so the
        update follows from expanding (P - x^length)^n.
        """

        def shift(coefficients: np.ndarray, copies: int) -> np.ndarray:
            return np.concatenate([np.zeros(copies * length, np.int64), coefficients])[
                : len(coefficients)
            ]

        singles, pairs, triples = self._ways.values()
        identity = np.eye(1, len(singles), dtype=np.int64)[0]
        triples += -3 * shift(pairs, 1) + 3 * shift(singles, 2) - shift(identity, 3)
        pairs += -2 * shift(singles, 1) + shift(identity, 2)
        singles[length] = 0


def _pack_exact_fits(inventory: _ChunkInventory) -> Counter[Pattern]:
    patterns = Counter()
    for length in reversed(inventory.remaining()):
        # Start each sequence with enough chunks of this length that three more would cover the remaining capacity.
        for copies in range(
            max(1, math.ceil(inventory.capacity / length) - 3),
            inventory.capacity // length + 1,
        ):
            prefix = (length,) * copies
            while (
                inventory.times(prefix)
                and (suffix := inventory.complement(prefix)) is not None
            ):
                patterns[prefix + suffix] += inventory.take(prefix + suffix)
    return patterns


def _pack_best_fit(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Pack with best-fit decreasing, processing all sequences that share a pattern as one batch."""
    patterns = Counter()
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit = max(
                (pattern for pattern in patterns if sum(pattern) + length <= capacity),
                key=sum,
                default=(),
            )
            copies = min((capacity - sum(best_fit)) // length, remaining)
            num_sequences = (
                min(patterns[best_fit], remaining // copies)
                if best_fit
                else remaining // copies
            )
            patterns[best_fit + (length,) * copies] += num_sequences
            patterns -= Counter({best_fit: num_sequences})
            remaining -= num_sequences * copies
    return patterns


def _build_placement_table(patterns: Mapping[Pattern, int]) -> pa.Table:
    """Build one row per (pattern, length) with its range of chunk row numbers and its first sequence ID and offset.

    Each pattern nearly exhausts one length, so the row count depends on the capacity rather than the corpus size.
    """
    rows, assigned, sequence_id = [], Counter(), 0
    for pattern, num_sequences in patterns.items():
        offset = 0
        for length, copies in Counter(pattern).items():
            rows.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + num_sequences * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += num_sequences * copies
            offset += length * copies
        sequence_id += num_sequences
    column_names = [
        "length",
        "first_number",
        "next_number",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
