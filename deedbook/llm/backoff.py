"""Stupid-backoff language-model scores (Brants et al. 2007), as a partitioned join.

1. Tokenise the documents once, into blocks of a few megabytes.
2. Explode each block into its n-grams and hash-partition them into shards.
3. Join each shard of n-grams to the same shard of the count table.
4. Shuffle the counts back to their block and sum the word scores per document.

Count tables are never broadcast, collected or pruned. N-grams are pre-aggregated per block, so a
frequent n-gram adds only one entry per block to its shard. The entries for each (block, shard) pair
are packed into arrays in a single row, and their counts are returned in the same order, so the
return shuffle needs no n-gram keys. This shuffles about 9 bytes per n-gram.

With millions of blocks, one entry per block would skew the shards that hold frequent n-grams, and
rows would shrink to single entries. In that case blocks are grouped for two-stage aggregation:
intermediate partitions (relays) combine each group's n-grams before the shard shuffle, then map the
joined counts back to the blocks. This does not affect the scores.

Words are lower-cased and split on ASCII whitespace. N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from deedbook.llm import arrays
from deedbook.llm.tables import select_texts
from deedbook.llm.tasks import map_batches, runs_in_steps
from deedbook.operators.sizing import get_shuffle_task_count
from deedbook.sources.scratch import materialise, tidy_run

BACKOFF_FACTOR = 0.4
_NGRAMS_PER_SHARD = 1 << 20
_SHARDS_PER_TASK = 8
# Maximum number of blocks to shuffle directly to the shards, without two-stage aggregation.
_DIRECT_BLOCKS = 1 << 13

_BLOCKS_SCHEMA = "doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, vocabulary ARRAY<BIGINT>, codes ARRAY<INT>"
_NGRAMS_SCHEMA = "block BIGINT, shard INT, hashes ARRAY<BIGINT>, counts ARRAY<INT>"
_RELAYED_NGRAMS_SCHEMA = (
    "block BIGINT, shard INT, hashes ARRAY<BIGINT>, counts ARRAY<BIGINT>"
)
_COUNT_TABLE_SCHEMA = "shard INT, hashes ARRAY<BIGINT>, counts ARRAY<BIGINT>"
_JOINED_COUNTS_SCHEMA = "block BIGINT, shard INT, counts ARRAY<BIGINT>"
_SCORES_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, log10_score DOUBLE, matched ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class NgramModel:
    """The count tables of a corpus, one per n-gram length up to `order`."""

    path: str
    order: int
    shards: int
    n_words: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        return cls(path, *spark.read.parquet(f"{path}/summary").first())

    def counts(self, spark: SparkSession, n: int) -> DataFrame:
        return spark.read.schema(_COUNT_TABLE_SCHEMA).parquet(f"{self.path}/{n}-grams")


@dataclass(frozen=True)
class _TokenizedBlocks:
    """A materialised table of `count` tokenised blocks."""

    table: DataFrame
    count: int
    n_words: int

    @property
    def shards(self) -> int:
        """Return a shard count high enough to fit each shard in memory and keep all tasks busy."""
        n_tasks = get_shuffle_task_count(self.table.sparkSession)
        return max(
            math.ceil(self.n_words / _NGRAMS_PER_SHARD), _SHARDS_PER_TASK * n_tasks
        )


def _tokenise(batch: pa.RecordBatch) -> Sequence:
    words = arrays.Words.of(pc.utf8_lower(batch["text"]))
    vocabulary = arrays.hash_strings(words.vocabulary)
    columns = batch["doc_id"], np.diff(words.offsets), vocabulary, words.codes
    return [
        arrays.to_list_array(np.array([0, len(column)]), column) for column in columns
    ]


def _write_blocks(docs: DataFrame) -> _TokenizedBlocks:
    tokenised = map_batches(select_texts(docs), _tokenise, _BLOCKS_SCHEMA)
    table = materialise(tokenised.withColumn("block", monotonically_increasing_id()))
    words_per_block = expr("aggregate(lengths, 0L, (total, length) -> total + length)")
    n_blocks, n_words = table.agg(F.count("*"), F.sum(words_per_block)).first()
    return _TokenizedBlocks(table, n_blocks, n_words or 0)


def _hash_ngrams(
    block: pa.RecordBatch | pa.Table, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and hashes of the n-grams in one block."""
    lengths, vocabulary, codes = (
        arrays.flatten(block[name])[1] for name in ("lengths", "vocabulary", "codes")
    )
    ends = np.flatnonzero(arrays.positions(arrays.lengths_to_offsets(lengths)) >= n - 1)
    return ends, arrays.window_hashes(vocabulary[codes], n)[ends - (n - 1)]


def _partition_by_shard(
    block_id: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, shards: int
) -> Sequence:
    """Range-partition sorted hashes and their counts into one row per shard."""
    shard_ids = (((hashes >> 32) + (1 << 31)) * shards) >> 32
    offsets = arrays.run_offsets(shard_ids)
    return [
        pa.repeat(block_id, len(offsets) - 1),
        pa.array(shard_ids[offsets[:-1]], pa.int32()),
        arrays.to_list_array(offsets, hashes),
        arrays.to_list_array(offsets, counts),
    ]


def _explode_ngrams(blocks: DataFrame, n: int, shards: int) -> DataFrame:
    """Return each block's distinct n-grams with their per-block counts."""

    def explode_block(block: pa.RecordBatch) -> Sequence:
        hashes = np.sort(_hash_ngrams(block, n)[1])
        run_offsets = arrays.run_offsets(hashes)
        counts = np.diff(run_offsets).astype(np.int32)
        return _partition_by_shard(
            block["block"][0], hashes[run_offsets[:-1]], counts, shards
        )

    def explode_batch(batch: pa.RecordBatch) -> Sequence:
        parts = [explode_block(batch.slice(row, 1)) for row in range(batch.num_rows)]
        return [pa.concat_arrays(column) for column in zip(*parts)]

    return map_batches(blocks.drop("doc_ids"), explode_batch, _NGRAMS_SCHEMA)


def _aggregate_counts(ngrams: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct hashes, their total counts, and each entry's index into them."""
    hashes, inverse = np.unique(
        arrays.flatten(ngrams["hashes"])[1], return_inverse=True
    )
    return (
        hashes,
        np.bincount(inverse, arrays.flatten(ngrams["counts"])[1]).astype(np.int64),
        inverse,
    )


def _count_shard(ngrams: pa.Table) -> pa.Table:
    hashes, counts, _ = _aggregate_counts(ngrams)
    return pa.table(
        {"shard": ngrams["shard"][:1], "hashes": [hashes], "counts": [counts]}
    )


def _with_counts(ngrams: pa.Table, counts: np.ndarray) -> pa.Table:
    offsets = arrays.lengths_to_offsets(
        pc.list_value_length(ngrams["hashes"]).to_numpy()
    )
    count_lists = arrays.to_list_array(offsets, counts)
    return ngrams.select(["block", "shard"]).append_column("counts", count_lists)


def _join_self_counts(ngrams: pa.Table) -> pa.Table:
    """Join a shard's n-grams to their own total counts, to score a corpus against itself."""
    _, counts, inverse = _aggregate_counts(ngrams)
    return _with_counts(ngrams, counts[inverse])


def _join_model_counts(ngrams: pa.Table, table: pa.Table) -> pa.Table:
    indices = pc.index_in(
        pc.list_flatten(ngrams["hashes"]), pc.list_flatten(table["hashes"])
    )
    counts = pc.list_flatten(table["counts"]).take(indices).fill_null(0)
    return _with_counts(ngrams, counts.to_numpy())


def _map_counts_to_blocks(ngrams: pa.Table, joined: pa.Table) -> pa.Table:
    counts = arrays.flatten(joined.sort_by("shard")["counts"])[1]
    return _with_counts(ngrams, counts[_aggregate_counts(ngrams)[2]])


def _route_to_shards(
    blocks: _TokenizedBlocks, n: int, shards: int
) -> tuple[DataFrame, Callable]:
    """Return the sharded n-grams and a function that maps joined counts back to their blocks.

    With two-stage aggregation, each relay combines one hash range for one group of blocks, and its
    ID replaces the block ID downstream. The fan-in of both relays and shards is then about the
    square root of the number of blocks.
    """
    if blocks.count <= _DIRECT_BLOCKS:
        return _explode_ngrams(blocks.table, n, shards), lambda joined: joined
    n_groups = math.ceil(math.sqrt(blocks.count))
    n_ranges = math.ceil(blocks.shards / n_groups)
    relay_id = pmod(xxhash64("block"), lit(n_groups)) * n_ranges + col("shard")
    exploded = _explode_ngrams(blocks.table, n, n_ranges)

    def group_by_relay():
        return exploded.withColumn("relay", relay_id).groupBy("relay")

    def pre_aggregate(ngrams: pa.Table) -> pa.Table:
        hashes, counts, _ = _aggregate_counts(ngrams)
        columns = _partition_by_shard(ngrams["relay"][0], hashes, counts, shards)
        return pa.table(columns, ["block", "shard", "hashes", "counts"])

    def route_to_blocks(joined: DataFrame) -> DataFrame:
        return (
            group_by_relay()
            .cogroup(joined.groupBy("block"))
            .applyInArrow(_map_counts_to_blocks, _JOINED_COUNTS_SCHEMA)
        )

    return (
        group_by_relay().applyInArrow(pre_aggregate, _RELAYED_NGRAMS_SCHEMA),
        route_to_blocks,
    )


def _counts_by_position(
    block: pa.Table, joined: pa.Table, n: int, doc_indices: np.ndarray, leave_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word of a block, or 0 if there is none."""
    ends, hashes = _hash_ngrams(block, n)
    sort_order = np.argsort(hashes, kind="stable")
    ends = ends[sort_order]
    hashes = hashes[sort_order]
    shard_counts = joined.filter(pc.equal(joined["n"], n)).sort_by("shard")
    counts = np.zeros(len(doc_indices), np.int64)
    repeats = np.diff(arrays.run_offsets(hashes))
    counts[ends] = np.repeat(arrays.flatten(shard_counts["counts"])[1], repeats)
    if leave_out:
        in_doc_counts = np.diff(arrays.run_offsets(hashes, doc_indices[ends]))
        counts[ends] -= np.repeat(in_doc_counts, in_doc_counts)
    return counts


def _score_block(
    block: pa.Table,
    joined: pa.Table,
    *,
    order: int,
    n_words: int,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    lengths = arrays.flatten(block["lengths"])[1]
    offsets = arrays.lengths_to_offsets(lengths)
    doc_indices = arrays.parent_indices(offsets)
    context_counts = np.maximum(n_words - leave_out * lengths, 1)[doc_indices]
    frequency = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), np.int64)
    for n in range(1, order + 1):
        counts = _counts_by_position(block, joined, n, doc_indices, leave_out)
        seen = np.flatnonzero((counts > 0) & (context_counts > 0))
        frequency[seen], matched_order[seen] = counts[seen] / context_counts[seen], n
        context_counts = np.roll(counts, 1)
    backoff_steps = np.minimum(arrays.positions(offsets) + 1, order) - matched_order
    scores = np.log10(frequency) + backoff_steps * math.log10(backoff)
    match_counts = np.bincount(
        doc_indices * (order + 1) + matched_order, minlength=len(lengths) * (order + 1)
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_words": lengths,
            "log10_score": np.bincount(doc_indices, scores, len(lengths)).astype(float),
            "matched": arrays.to_list_array(
                np.arange(len(lengths) + 1) * (order + 1), match_counts
            ),
        }
    )


def _score_documents(
    blocks: DataFrame, joined: Sequence[DataFrame], **model
) -> DataFrame:
    # Materialise one n-gram length at a time, so that only one of these shuffles is on disk.
    materialised = [
        materialise(df.withColumn("n", lit(n))) for n, df in enumerate(joined, 1)
    ]
    score = partial(_score_block, order=len(joined), **model)
    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.union, materialised).groupBy("block"))
        .applyInArrow(lambda block, counts: score(block, counts), _SCORES_SCHEMA)
        .withColumn("perplexity", expr("pow(10, -try_divide(log10_score, n_words))"))
    )


@runs_in_steps
def score_against_rest(
    docs: DataFrame, order: int = 3, backoff: float = BACKOFF_FACTOR
) -> DataFrame:
    """Score each document against the n-gram counts of all other documents (leave-one-out).

    A word's score is the relative frequency of the longest known n-gram that ends with it,
    multiplied by `backoff` for each context word dropped. An out-of-vocabulary word backs off once
    more, to a count of one. Duplicates of a document count as other documents.

    The output columns are `doc_id`, `n_words`, the summed `log10_score`, `matched` (the number of
    words whose longest known n-gram has length 0, 1, ...) and `perplexity`. A text without words
    scores 0 and has a null perplexity.
    """
    blocks = _write_blocks(docs)

    def join_counts(n: int) -> DataFrame:
        ngrams, route_to_blocks = _route_to_shards(blocks, n, blocks.shards)
        return route_to_blocks(
            ngrams.groupBy("shard").applyInArrow(
                _join_self_counts, _JOINED_COUNTS_SCHEMA
            )
        )

    joined = [join_counts(n) for n in range(1, order + 1)]
    return _score_documents(
        blocks.table, joined, n_words=blocks.n_words, backoff=backoff, leave_out=True
    )


def count_ngrams(docs: DataFrame, path: str, order: int = 3) -> NgramModel:
    """Write the count tables of a corpus to a new directory, for scoring other documents."""
    spark = docs.sparkSession
    with tidy_run(spark):
        blocks = _write_blocks(docs)
        shards, n_words = blocks.shards, blocks.n_words
        for n in range(1, order + 1):
            sharded = _route_to_shards(blocks, n, shards)[0].groupBy("shard")
            sharded.applyInArrow(_count_shard, _COUNT_TABLE_SCHEMA).write.parquet(
                f"{path}/{n}-grams"
            )
    summary = spark.createDataFrame(
        [(order, shards, n_words)], ["order", "shards", "n_words"]
    )
    summary.write.parquet(f"{path}/summary")
    return NgramModel(path, order, shards, n_words)


@runs_in_steps
def score_against(
    docs: DataFrame, model: NgramModel, backoff: float = BACKOFF_FACTOR
) -> DataFrame:
    """Score documents against another corpus's counts; see `score_against_rest` for the output."""
    spark = docs.sparkSession
    blocks = _write_blocks(docs)
    # Salt the join when the input outgrows the model's shards, replicating each shard per salt.
    n_salts = max(1, math.ceil(blocks.n_words / (model.shards * _NGRAMS_PER_SHARD)))
    block_salt = pmod(F.hash("block"), lit(n_salts))
    all_salts = explode(sequence(lit(0), lit(n_salts - 1)))

    def join_counts(n: int) -> DataFrame:
        ngrams, route_to_blocks = _route_to_shards(blocks, n, model.shards)
        salted_ngrams = ngrams.withColumn("lane", block_salt).groupBy("shard", "lane")
        model_counts = (
            model.counts(spark, n)
            .withColumn("lane", all_salts)
            .groupBy("shard", "lane")
        )
        return route_to_blocks(
            salted_ngrams.cogroup(model_counts).applyInArrow(
                _join_model_counts, _JOINED_COUNTS_SCHEMA
            )
        )

    joined = [join_counts(n) for n in range(1, model.order + 1)]
    return _score_documents(
        blocks.table, joined, n_words=model.n_words, backoff=backoff, leave_out=False
    )
