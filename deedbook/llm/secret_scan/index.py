"""An inverted index from trigrams to texts, stored as a Parquet table.

The index is split into segments of a few megabytes of text, so building it needs no shuffle and
posting lists stay bounded even for common trigrams. Postings are small segment-local text IDs.
One extra directory row per segment maps those IDs to text keys.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    xxhash64,
)

from deedbook.llm import arrays
from deedbook.llm.secret_scan.trigrams import TrigramQuery
from deedbook.llm.tables import sanitize_text
from deedbook.llm.tasks import split_batches, map_batches
from deedbook.sources.tables import empty_table

_INDEX_SCHEMA = (
    "segment STRING, trigram INT, postings ARRAY<INT>, text_keys ARRAY<BIGINT>"
)
_CANDIDATES_SCHEMA = "text_key BIGINT, queries ARRAY<INT>"
# Sentinel trigram value for the directory row, which lists a segment's text keys.
_DIRECTORY_KEY = -1
# Process segments in chunks so only one chunk's duplicate trigrams are in memory at a time.
_PART_BYTES = 256 << 10


def text_key() -> Column:
    """Return the content hash that keys a text in the index. Collisions only add false candidates."""
    return xxhash64(sanitize_text()).alias("text_key")


def _build_postings(texts: pa.Array, first: int) -> np.ndarray:
    """Return distinct (trigram, text ID) pairs packed into int64 values. IDs start at `first`."""
    offsets, data = arrays.utf8_bytes(pc.ascii_lower(texts))
    text_ids = arrays.parent_indices(offsets) + first
    trigrams = (
        data[:-2].astype(np.int32) << 16 | data[1:-1].astype(np.int32) << 8 | data[2:]
    )
    entries = (trigrams.astype(np.int64) << 32 | text_ids[2:])[
        text_ids[:-2] == text_ids[2:]
    ]
    entries.sort()
    return entries[arrays.run_offsets(entries)[:-1]]


def _build_segment(batch: pa.RecordBatch) -> Sequence:
    chunks = [chunk["text"] for chunk in split_batches([batch], _PART_BYTES)]
    chunk_offsets = arrays.lengths_to_offsets(list(map(len, chunks))).tolist()
    entries = np.concatenate(list(map(_build_postings, chunks, chunk_offsets)))
    entries.sort()
    row_offsets = arrays.run_offsets(entries >> 32)
    return (
        pa.repeat(uuid.uuid4().hex, len(row_offsets)),
        np.append(_DIRECTORY_KEY, entries[row_offsets[:-1]] >> 32),
        arrays.to_list_array(np.append(0, row_offsets), entries.astype(np.int32)),
        arrays.to_list_array(
            np.append(0, np.full(len(row_offsets), len(batch))), batch["text_key"]
        ),
    )


@dataclass(frozen=True)
class TrigramIndex:
    """A persisted index. It stores all trigrams, so new rules do not require a rebuild."""

    spark: SparkSession
    path: str

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "TrigramIndex":
        texts_df = docs.select(text_key(), sanitize_text().alias("text"))
        map_batches(texts_df, _build_segment, _INDEX_SCHEMA).write.parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def candidates(self, queries: Mapping[int, TrigramQuery]) -> DataFrame:
        """Return each `text_key` that matches any of the `queries`, with the matching query IDs."""
        if not queries:
            return empty_table(self.spark, _CANDIDATES_SCHEMA)
        index_df = self.spark.read.schema(_INDEX_SCHEMA).parquet(self.path)
        clauses = [
            (query_id, sorted(clause))
            for query_id in queries
            for clause in queries[query_id]
        ]
        query_trigrams = sorted(
            {trigram for _, clause in clauses for trigram in clause}
        )
        clauses_sql = ", ".join(
            f"named_struct('query', {query_id}, 'clause', array({', '.join(map(str, clause))}))"
            for query_id, clause in clauses
        )
        # A trigram missing from the segment has null postings, which makes the intersection null.
        intersection_sql = """aggregate(clause, postings[clause[0]],
            (found, trigram) -> array_intersect(found, postings[trigram]))"""
        return (
            index_df.filter(col("trigram").isin(_DIRECTORY_KEY, *query_trigrams))
            .groupBy("segment")
            .agg(
                expr("map_from_entries(collect_list((trigram, postings))) AS postings"),
                flatten(collect_list("text_keys")).alias("text_keys"),
            )
            .selectExpr("postings", "text_keys", f"inline(array({clauses_sql}))")
            .selectExpr(
                "query", f"transform({intersection_sql}, at -> text_keys[at]) AS found"
            )
            .select("query", explode("found").alias("text_key"))
            .groupBy("text_key")
            .agg(collect_set("query").alias("queries"))
        )
