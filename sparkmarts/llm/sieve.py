"""Bloom filter prefiltering to avoid shuffling documents that a step does not affect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from sparkmarts.llm.columns import unique_column_name

# A full filter is about 40 MB to broadcast. It stays selective up to roughly ten million ids.
BLOOM_FILTER_WORDS = 2**20


def split_by_bloom_filter(
    docs: DataFrame, lookup: DataFrame, filter_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` might be in ``lookup`` and rows whose id definitely is not.

    The Bloom filter is capped at ``filter_words`` 64-bit words, so it is safe to broadcast for any number of ids.
    A saturated filter only adds false positives to the first DataFrame.
    """
    word_col = unique_column_name(docs, "filter_word")
    bits_col = unique_column_name(docs, "filter_bits")
    id_hash = xxhash64(col("doc_id").cast("string"))
    word_index = pmod(id_hash, lit(filter_words))
    bit_mask = _bloom_bit_mask(id_hash)
    bloom_filter = lookup.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    probed = docs.withColumn(word_col, word_index).join(
        broadcast(bloom_filter), word_col, "left"
    )
    might_match = col(bits_col).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.filter(might_match).drop(word_col, bits_col), probed.filter(
        ~might_match
    ).drop(word_col, bits_col)


def _bloom_bit_mask(id_hash: Column) -> Column:
    positions = (
        shiftrightunsigned(id_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
