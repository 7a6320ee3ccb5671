"""Filter a large table by key without shuffling the whole table.

A key set may be too large to broadcast and still match only a small part of the table. A
fixed-size Bloom filter, with one bit set by the hash of each id, drops most rows before the
shuffle. Only the remaining rows go through the exact join.
"""

from collections.abc import Sequence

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

from cartcast.operators.skew import reads_large_files, hint_sort_merge_if_large
from cartcast.sources.folders import materialize

# Bloom filter size in 64-bit words. Five million ids set about one bit in seven.
SIEVE_WORDS = 1 << 19


def _word_and_bit(name: str) -> tuple[Column, Column]:
    key_hash = xxhash64(col(name).cast("long"))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    return shiftrightunsigned(key_hash, 6) % SIEVE_WORDS, bit


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite misses in ``keys_df`` on id column ``name``."""
    if not reads_large_files(rows):
        return rows, rows.limit(0)
    word, bit = _word_and_bit(name)
    words = materialize(
        keys_df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    )
    is_set = (word == col("_word")) & (col("_bits").bitwiseAND(bit) != 0)
    bitmap = broadcast(words)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``. The first key column must be an id."""
    possible_matches, _ = split_by_bloom_filter(rows, keys_df, key[0])
    return possible_matches.join(
        hint_sort_merge_if_large(keys_df.select(*key)), list(key), "left_semi"
    )
