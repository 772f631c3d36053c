"""Candidate generation: filter a corpus down to the shingle sets that may have a match.

Every filter is exact, with no false negatives: a pruned set cannot reach the similarity threshold.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from deedbook.llm.jaccard.shingles import (
    SimilarityConfig,
    sets_to_list_array,
    set_key,
    shingle_sets,
)
from deedbook.llm.tables import row_key, select_texts
from deedbook.llm.tasks import map_columns
from deedbook.operators.grouping import first_row_per_group
from deedbook.operators.skew import prefilter_by_keys
from deedbook.sources.scratch import materialise

# `head` extends the standard prefix by the minimum overlap divided by this value.
_HEAD_EXTENSION = 8


def summarise_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document with its `set_key`, `size` and `head` (its lowest hashes).

    The k-th lowest shingle that a set shares with a matching set is among its lowest
    size - least_overlap + k. The head is an extended prefix that holds several such shingles, so a
    set with a match has at most `max_unshared` shingles in its head that occur in no other head.
    """

    def extension_length(size: np.ndarray) -> np.ndarray:
        return -(-similarity.least_overlap(size) // _HEAD_EXTENSION)

    def summarise_batch(texts: pa.Array) -> Sequence:
        sets = shingle_sets(texts, similarity.words)
        sizes = np.array(list(map(len, sets)))
        min_overlaps = similarity.least_overlap(sizes)
        head_lengths = sizes - min_overlaps + extension_length(sizes)
        heads = sets_to_list_array(
            [shingles[:length] for shingles, length in zip(sets, head_lengths)]
        )
        return (
            list(map(set_key, sets)),
            sizes,
            heads,
            head_lengths - extension_length(min_overlaps),
        )

    schema = "set_key BINARY, size BIGINT, head ARRAY<BIGINT>, max_unshared BIGINT"
    return map_columns(
        select_texts(docs).withColumn("row_key", row_key()),
        ["text"],
        summarise_batch,
        schema,
    )


def deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its number of `copies` and the `first` by doc_id."""
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    return (
        summaries.filter("size > 0")
        .groupBy("set_key", "size", "max_unshared")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
    )


def filter_candidates(sets: DataFrame, summaries: DataFrame) -> DataFrame:
    """Keep sets whose heads overlap enough with other heads; a shared passage or two is too few."""
    set_hash = xxhash64("set_key").alias("owner")
    unshared_counts = (
        summaries.select(set_hash, "head")
        .select("owner", explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(count("*").alias("unshared"))
    )
    return (
        sets.select("*", set_hash)
        .join(unshared_counts, "owner", "left")
        .filter("coalesce(unshared, 0) <= max_unshared")
        .select("set_key", "size", "copies", "first", "first.row_key")
    )


def with_shingles(
    sets: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add a `set_id` and the full `shingles`, recomputed from each set's first document.

    Re-reading these few texts is cheaper than storing the shingles of every document.
    """
    texts = select_texts(docs).select(row_key().alias("row_key"), "text")
    texts = first_row_per_group(
        prefilter_by_keys(texts, sets, "row_key", sets.count()), ["row_key"], "text"
    )
    shingled = map_columns(
        texts.join(sets, "row_key").drop("row_key"),
        ["text"],
        lambda batch: [sets_to_list_array(shingle_sets(batch, similarity.words))],
        "shingles ARRAY<BIGINT>",
    )
    return materialise(shingled.withColumn("set_id", monotonically_increasing_id()))
