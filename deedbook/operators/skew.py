"""Skew-resistant joins for data in which one key holds a large share of all rows.

Catch-all addresses and city-centre outcodes are typical hot keys. Adaptive query execution (AQE)
cannot split them when one side of the join comes directly from an aggregation, which is the usual
case here. Hot key detection affects only how work is partitioned, never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod, sequence, when

from deedbook.operators import sizing

# Keep salt buckets small so that several landing in the same task do not overload it.
_SALT_BUCKETS_PER_TASK = 16
# Expected number of sampled rows for the smallest key worth salting.
_SAMPLES_PER_HOT_KEY = 100
# At this many keys per 64-bit word, a Bloom filter still rejects about half of non-matching rows.
_MAX_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class HotKeys:
    """The keys of a DataFrame that each have more rows than a single task should process."""

    key_hash: Column
    holds_row: Column
    # Target salt bucket size, and the resulting bucket counts for the largest key and all hot keys.
    rows_per_piece: float
    most_pieces: int
    all_pieces: int


_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, HotKeys | None]] = (
    WeakKeyDictionary()
)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys from a sample of key hashes. There are at most as many hot keys as tasks.

    Results are cached per DataFrame and key columns, so joins and windows share one sampling pass.
    """
    if sizing.is_small(df):
        return None
    spark = df.sparkSession
    cache = _hot_key_cache.setdefault(df, {})
    cache_key = (
        tuple(keys),
        sizing.get_int_setting(spark, sizing.MIN_ROWS_SETTING),
        sizing.get_shuffle_task_count(spark),
    )
    if cache_key not in cache:
        cache[cache_key] = _sample_hot_keys(df, *cache_key)
    return cache[cache_key]


def _sample_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int, num_tasks: int
) -> HotKeys | None:
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    # Cast to string so that hashes match on both sides of a join even if the key types differ.
    key_hash = f"xxhash64({', '.join(f'CAST(`{key}` AS STRING)' for key in keys)})"
    counts = (
        df.selectExpr(f"{key_hash} AS key_hash")
        .sample(fraction, seed=0)
        .rollup("key_hash")
        .count()
        .filter(f"count >= {min_rows * fraction}")
        .orderBy("count", ascending=False)
        .limit(num_tasks + 1)
    )
    sample_counts = dict(counts.collect())
    samples_per_task = sample_counts.pop(None, 0) / num_tasks
    hot_counts = {
        f"{value}L": count
        for value, count in sample_counts.items()
        if count >= samples_per_task
    }
    if not hot_counts:
        return None
    samples_per_bucket = samples_per_task / _SALT_BUCKETS_PER_TASK
    return HotKeys(
        key_hash=expr(key_hash),
        holds_row=expr(f"{key_hash} IN ({', '.join(hot_counts)})"),
        rows_per_piece=samples_per_bucket / fraction,
        most_pieces=math.ceil(max(hot_counts.values()) / samples_per_bucket),
        all_pieces=math.ceil(sum(hot_counts.values()) / samples_per_bucket),
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    like: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    The salt is a hash of `spread_by`, so it is deterministic across task retries. That column must
    vary within a key. Only the lookup rows of hot keys are replicated. If `df` is expensive to
    recompute, pass a cheap DataFrame with the same hot keys as `like` to sample it instead.
    Salting is skipped when the lookup is small enough for Spark to broadcast.
    """
    is_broadcast = may_broadcast and sizing.fits_broadcast(lookup)
    hot_keys = (
        None if is_broadcast else find_hot_keys(df if like is None else like, keys)
    )
    if not may_broadcast:
        lookup = lookup.hint("merge")
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    num_buckets = when(hot_keys.holds_row, hot_keys.most_pieces).otherwise(1)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        df.withColumn("_piece", pmod(F.hash(spread_by), num_buckets))
        .join(lookup.withColumn("_piece", all_salts), [*keys, "_piece"], how)
        .drop("_piece")
    )


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_by: str,
    right_by: str,
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either side."""
    right_hot_keys = find_hot_keys(right, keys)
    if not right_hot_keys:
        return salted_join(left, right, keys, spread_by=left_by)
    is_hot = right_hot_keys.holds_row
    left_salted = salted_join(
        left.filter(~is_hot), right.filter(~is_hot), keys, spread_by=left_by
    )
    right_salted = salted_join(
        right.filter(is_hot), left.filter(is_hot), keys, spread_by=right_by
    )
    return left_salted.unionByName(right_salted)


def _build_key_filter(df: DataFrame, keys_df: DataFrame, key: str, key_count: int):
    """Return a broadcast table and a join condition met by every row whose key is in `keys_df`.

    The table never exceeds the broadcast key limit. Up to that limit, it holds the key hashes.
    Above it, it holds the words of a Bloom filter that sets three bits per key. Return None if
    filtering would not help.
    """
    limit = sizing.get_int_setting(df.sparkSession, sizing.BROADCAST_KEYS_SETTING)
    if key_count > _MAX_KEYS_PER_WORD * limit or sizing.is_small(df):
        return None
    if key_count <= limit:
        hashes = keys_df.selectExpr(f"xxhash64({key}) AS _wanted")
        return broadcast(hashes), expr(f"xxhash64({key}) = _wanted")
    word_index = f"pmod(xxhash64({key}), {limit})"
    bit_mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {shift}) & 63)" for shift in (0, 6, 12)
    )
    words = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    return broadcast(words), expr(
        f"{word_index} = _word AND (_bits | {bit_mask}) = _bits"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Drop rows that cannot match `keys_df` before the shuffle; false positives may remain.

    This keeps a monthly batch from shuffling the whole store. If `key_count`, the row count of
    `keys_df`, is too large for any filter, nothing is dropped and the downstream join does all
    the filtering.
    """
    key_filter = _build_key_filter(df, keys_df, key, key_count)
    return df.join(*key_filter, "left_semi") if key_filter else df


def anti_join_by_key(
    df: DataFrame, excluded_df: DataFrame, key: str, excluded_count: int
) -> DataFrame:
    """Anti join on a key that is unique in `df`, shuffling only the rows that may match."""
    excluded_keys = excluded_df.select(key).distinct()
    if key_filter := _build_key_filter(df, excluded_df, key, excluded_count):
        false_positives = df.join(*key_filter, "left_semi").join(
            excluded_keys, key, "left_anti"
        )
        return df.join(*key_filter, "left_anti").unionByName(false_positives)
    return df.join(excluded_keys, key, "left_anti").select(*df.columns)
