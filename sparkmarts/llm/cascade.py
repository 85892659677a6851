"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., IEEE S&P 2017).

The first level stores the member keys. The second stores the first level's false positives within a known universe,
the third stores the member keys that pass the second, and so on until a level has no false positives. A key in the
universe is a member if and only if it passes an odd number of levels. The filters are built and queried using only
Spark built-in functions.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from sparkmarts.llm.columns import integer_array
from sparkmarts.workspace import Intermediates

MAX_CASCADE_BYTES = 64 * 1024 * 1024

# Minimum filter size. Oversizing filters for small key sets has negligible cost and reduces the number of levels.
_MIN_BITS = 8192
_LATER_LEVEL_HASH_COUNT = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, using ``hashes`` hash functions seeded by ``level``."""

    level: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, level: int, hash_count: int, word_count: int
    ) -> "BloomFilter":
        bits = keys.select(
            explode(
                array(*_bit_positions(col("key"), level, hash_count, word_count))
            ).alias("bit")
        )
        masks = bits.groupBy(expr("bit DIV 64")).agg(
            expr("bit_or(shiftleft(1L, int(bit % 64)))")
        )
        masks_by_index = dict(masks.collect())
        return cls(
            level,
            hash_count,
            tuple(
                masks_by_index.get(word_index, 0) for word_index in range(word_count)
            ),
        )

    def accepts(self, key: Column) -> Column:
        words = integer_array(self.words)
        bits = _bit_positions(key, self.level, self.hashes, len(self.words))
        checks = (
            getbit(get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int"))
            == 1
            for bit in bits
        )
        return reduce(lambda acc, check: acc & check, checks)


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade whose levels alternate between member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members: DataFrame,
        universe: DataFrame,
        max_bytes: int = MAX_CASCADE_BYTES,
        min_bits: int = _MIN_BITS,
    ) -> "Cascade":
        """Build a cascade that is exact for every non-null ``key`` in ``members`` and ``universe``.

        Both inputs may contain duplicates. The universe is counted and filtered, but only keys that pass the first
        level are shuffled, and that level is sized to produce fewer false positives than there are members. The
        cascade is serialized with every task, so ``ValueError`` is raised if it would exceed ``max_bytes``. Each
        member key takes about two to five bytes.
        """
        with Intermediates(members.sparkSession, "cascade") as intermediates:
            included = intermediates.materialize(
                members.select("key").dropna().distinct()
            )
            levels, key_count, candidates = (
                [],
                included.count(),
                universe.select("key").dropna(),
            )
            hash_count = _LATER_LEVEL_HASH_COUNT + math.ceil(
                math.log2(1 + candidates.count() / max(key_count, 1))
            )
            while key_count:
                word_count = math.ceil(
                    max(key_count * hash_count / math.log(2), min_bits) / 64
                )
                if (
                    8 * (word_count + sum(len(level.words) for level in levels))
                    > max_bytes
                ):
                    raise ValueError(
                        f"The cascade would take more than {max_bytes} bytes"
                    )
                levels.append(
                    BloomFilter.of(included, len(levels), hash_count, word_count)
                )
                false_positives = (
                    candidates.filter(levels[-1].accepts(col("key")))
                    .distinct()
                    .join(included, "key", "left_anti")
                )
                included, candidates, hash_count = (
                    intermediates.materialize(false_positives),
                    included,
                    _LATER_LEVEL_HASH_COUNT,
                )
                key_count = included.count()
            return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member. Keys outside the universe may produce false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member


def _bit_positions(
    key: Column, level: int, hash_count: int, word_count: int
) -> list[Column]:
    bit_count = lit(64 * word_count).cast("bigint")
    return [
        pmod(xxhash64(lit(level), lit(hash_index), key), bit_count)
        for hash_index in range(hash_count)
    ]
