"""Similarity joins that use blocking and signatures to avoid all-pairs comparison.

Strings become a candidate pair only if they share a signature, and every candidate is verified
exactly. In larger blocks, signatures cover more of each string to keep false candidates rare.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    explode,
    expr,
    levenshtein,
    size,
    when,
    xxhash64,
)

from deedbook.functions.addresses import trigrams
from deedbook.operators.cleaning import with_column_no_pushdown
from deedbook.operators.sizing import get_shuffle_task_count
from deedbook.operators.skew import salted_join
from deedbook.sources.scratch import materialise

# Segments per string in normal and large blocks, and the size above which a block is large.
_FEW_SEGMENTS = 3
_MANY_SEGMENTS = 8
_MANY_TEXTS = 100
# Length changes, in code points, that the first and second edits can make to the shorter string.
_SEGMENT_LENGTH_DELTAS = ((0, 0), (-1, 1), (1, -1), (0, 1), (1, 0), (1, 1))


def _masked_segment_hashes(
    texts: DataFrame,
    block_cols: Sequence[str],
    length_deltas: Sequence[tuple[int, int]],
) -> DataFrame:
    """Hash each string with two of its `segments` masked, for every combination of two segments.

    Segment boundaries are based on the shorter string of a pair, whose length is `n`. In the
    longer string, the lengths of the two masked segments differ by `length_deltas`.
    """
    masks = ", ".join(
        f"struct({first}, {second}, {deltas[0]}, {sum(deltas)})"
        for first, second in combinations(range(_MANY_SEGMENTS), 2)
        for deltas in length_deltas
    )

    def offset_expr(segment: str) -> str:
        return f"CAST(({segment}) * n DIV segments AS INT)"

    prefix = f"left(text, {offset_expr('first')})"
    middle = f"substr(text, {offset_expr('first + 1')} + shift + 1, {offset_expr('second')} - {offset_expr('first + 1')})"
    suffix = f"right(text, n - {offset_expr('second + 1')})"
    return (
        texts.selectExpr(
            "*", f"inline(array({masks})) AS (first, second, shift, growth)"
        )
        .withColumn("n", expr("length(text) - growth"))
        .filter("second < segments AND n >= 0")
        .selectExpr(
            *block_cols,
            "text",
            f"xxhash64({', '.join(block_cols)}, n, first, second, {prefix}, {middle}, {suffix})"
            " AS signature",
        )
    )


def find_pairs_within_two_edits(
    df: DataFrame, block_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Find all unique pairs of strings in a block with a Levenshtein distance of 1 or 2.

    Returns `block_cols`, `text`, `other_text` and `edit_distance`. Two edits affect at most two
    segments, so every such pair shares a signature once those segments are masked. There are no
    false negatives.
    """
    distinct_df = df.select(*block_cols, col(text_col).alias("text")).distinct()
    num_segments = when(col("count") > _MANY_TEXTS, _MANY_SEGMENTS).otherwise(
        _FEW_SEGMENTS
    )
    candidate_blocks = (
        distinct_df.groupBy(*block_cols)
        .count()
        .filter("count > 1")
        .withColumn("segments", num_segments)
    )
    texts = materialise(
        salted_join(
            distinct_df, candidate_blocks, block_cols, spread_by="text", like=df
        )
    )

    shorter_df = _masked_segment_hashes(texts, block_cols, _SEGMENT_LENGTH_DELTAS[:1])
    longer_df = _masked_segment_hashes(
        texts, block_cols, _SEGMENT_LENGTH_DELTAS
    ).withColumnRenamed("text", "other_text")
    candidate_pairs = (
        salted_join(
            longer_df,
            shorter_df,
            ["signature", *block_cols],
            spread_by="other_text",
            like=shorter_df,
            # Spark's size estimate does not account for each string having many signatures.
            may_broadcast=False,
        )
        .filter("length(text) < length(other_text) OR text < other_text")
        .select(*block_cols, "text", "other_text")
    )
    scored_pairs = with_column_no_pushdown(
        candidate_pairs, "edit_distance", levenshtein("text", "other_text", 2)
    )
    return scored_pairs.filter("edit_distance > 0").distinct()


def find_similar_trigram_pairs(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    threshold: float,
    miss_rate: float = 0.01,
    hashes_per_band: int = 6,
) -> DataFrame:
    """Find pairs of strings in a block with a trigram Jaccard similarity of at least `threshold`.

    Returns `block_cols`, `text` < `other_text` and the exact `similarity`. Candidates come from
    MinHash LSH, with enough bands that the false negative rate at the threshold is at most
    `miss_rate`. Whether a pair is found therefore depends only on that pair. With six hashes per
    band, about 1 in 100,000 pairs of unrelated streets collide in a band.
    """
    texts = materialise(
        df.select(*block_cols, col(text_col).alias("text"))
        .filter("length(text) >= 3")
        .distinct()
    )
    num_bands = math.ceil(
        math.log(miss_rate, 1 - min(threshold**hashes_per_band, 1 - miss_rate))
    )

    trigrams_df = (
        # Repartition because hashing is far more expensive than the planner infers from input size.
        texts.repartition(
            get_shuffle_task_count(df.sparkSession), "text", *block_cols
        ).withColumn("gram", explode(trigrams(col("text"))))
        # Hash in the block key so false negatives are independent across blocks with the same text.
        .withColumn("gram", xxhash64(*block_cols, "gram"))
    )
    minhashes = [
        f"min(xxhash64(gram, {seed}))" for seed in range(num_bands * hashes_per_band)
    ]
    signatures = ", ".join(
        f"xxhash64({', '.join(minhashes[band::num_bands])})"
        for band in range(num_bands)
    )
    banded_df = materialise(
        trigrams_df.groupBy(*texts.columns)
        .agg(expr(f"array({signatures}) AS signatures"))
        .selectExpr(*texts.columns, "explode(signatures) AS signature")
    )
    other_df = banded_df.withColumnRenamed("text", "other_text")
    candidate_pairs = (
        salted_join(banded_df, other_df, ["signature", *block_cols], spread_by="text")
        .filter("text < other_text")
        .select(*block_cols, "text", "other_text")
        .distinct()
    )
    left = trigrams(col("text"))
    right = trigrams(col("other_text"))
    similarity = size(array_intersect(left, right)) / size(array_union(left, right))
    return with_column_no_pushdown(candidate_pairs, "similarity", similarity).filter(
        col("similarity") >= threshold
    )
