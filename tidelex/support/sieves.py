"""Bloom filter pre-filtering to avoid shuffling rows that cannot match any other row.

The filter is a broadcast table of 64-bit words, where each key sets a few bits in a single word.
Its size is fixed, so more keys only pass more false positives to the exact matching downstream.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from tidelex.support.scratch import materialize

WORD_NUMBER_BITS, BITS_PER_KEY = 20, 4


def split_match_candidates(
    df: DataFrame, other_df: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, possibly matched) in ``other_df`` by 64-bit ``key_hash``."""
    return _split_by_hash_membership(
        df, key_hash, other_df.select(key_hash.alias("_hash"))
    )


def split_duplicate_candidates(
    df: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into (unique rows, possible duplicates) by ``key_hash``.

    Only the hashes are shuffled. Rows with the same hash always end up in the same output.
    """
    duplicate_hashes = (
        df.groupBy(key_hash.alias("_hash")).count().filter(col("count") > 1)
    )
    return _split_by_hash_membership(
        df, key_hash, materialize(duplicate_hashes.select("_hash"))
    )


def _split_by_hash_membership(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index = shiftrightunsigned("_hash", 64 - WORD_NUMBER_BITS)
    bit_positions = (
        shiftright("_hash", 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = df.withColumn("_hash", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    columns = df.columns
    return joined_df.filter(~may_match).select(columns), joined_df.filter(
        may_match
    ).select(columns)
