"""A Bloom filter of the stored keys, persisted as a table so that it scales with the store.

Each key sets six bits in one 64-bit word, with four keys per word on average. The filter therefore
uses about three bytes per key and has a false positive rate of about 0.4%.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

from deedbook.sources.batches import TableSet

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def _bloom_word_index(word_count: int) -> Column:
    return pmod(xxhash64("property_key"), lit(word_count)).alias("word")


def _bloom_bit_mask() -> Column:
    bits = (
        f"shiftleft(1L, int(xxhash64(property_key, {n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return expr(" | ".join(bits))


def save_bloom_filter(tables: TableSet, keyed_properties: DataFrame) -> None:
    word_count = max(1, math.ceil(keyed_properties.count() / _KEYS_PER_WORD))
    words = keyed_properties.groupBy(_bloom_word_index(word_count)).agg(
        bit_or(_bloom_bit_mask()).alias("bits")
    )
    batch = tables.begin("key-filter")
    batch.notes["word_count"] = word_count
    batch.replace("key_filter", words.sortWithinPartitions("word"))
    batch.commit()


def probe_bloom_filter(tables: TableSet, keys: DataFrame) -> DataFrame:
    """Add a `maybe_stored` flag to distinct keys. False means the key is definitely new."""
    word_count = tables.last_commit().notes["word_count"]
    return (
        keys.select(
            "*", _bloom_word_index(word_count), _bloom_bit_mask().alias("wanted")
        )
        .join(tables.read("key_filter"), "word", "left")
        .selectExpr(*keys.columns, "(bits & wanted) <=> wanted AS maybe_stored")
    )
