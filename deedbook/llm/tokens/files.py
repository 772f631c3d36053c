"""Store a corpus as a single array of token IDs, sharded into files that executors write and read.

The output directory holds the shard files (see `shard`) and a Parquet `manifest` listing them in
order. Each task attempt writes to a unique file name, and Spark commits the manifest row of only
one attempt. A lost executor can therefore leave an orphaned file, but that file is never read.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from deedbook.llm import arrays
from deedbook.llm.tables import select_texts
from deedbook.llm.tasks import BATCH_BYTES, arrow_schema, split_batches, ship_package
from deedbook.llm.tokens.pretrained import PretrainedTokenizer
from deedbook.llm.tokens.shard import ShardReader, ShardWriter
from deedbook.operators.ordering import group_and_sort
from deedbook.operators.sizing import get_shuffle_task_count
from deedbook.sources.files import Folder

MANIFEST_SCHEMA = "shard INT, file STRING, n_documents BIGINT, n_tokens BIGINT"
_DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


def _uri(folder: Folder) -> str:
    return quote(folder.full_path(), safe=":/@")


def write_token_files(
    docs: DataFrame, path: str, tokenizer: PretrainedTokenizer, eos_id: int
) -> None:
    """Write each document's token IDs followed by `eos_id`, in ascending `doc_id` order.

    A null or empty text is written as just the EOS token. Null doc_ids sort first, and ties are
    broken by a hash of the text. Fails if the directory already contains a manifest.
    """
    if not 0 <= eos_id < 1 << 31:
        raise ValueError(f"{eos_id} is no token ID")
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    folder = Folder(spark, path)
    folder.create_folder("")
    uri = _uri(folder)
    schema = arrow_schema(MANIFEST_SCHEMA)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches)
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = FileSystem.from_uri(uri)
        shard_id = TaskContext.get().partitionId()
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.tokens"
        with fs.open_output_stream(f"{root}/{file_name}") as file:
            writer = ShardWriter(file, max(tokenizer_bc.value.highest_id, eos_id))
            for batch in chain([first_batch], batches):
                offsets, ids = arrays.flatten(tokenizer_bc.value.encode(batch["text"]))
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                writer.add(
                    batch["doc_id"], offsets + np.arange(len(offsets)), ids_with_eos
                )
            n_documents, n_tokens = writer.finish()
        yield pa.record_batch(
            [[shard_id], [file_name], [n_documents], [n_tokens]], schema=schema
        )

    sort_keys = col("doc_id"), xxhash64("text")
    sorted_df = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df.mapInArrow(write_shard, MANIFEST_SCHEMA).write.parquet(
        f"{folder.path}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard, adding `start`: the total token count of all preceding shards."""
    shards_df = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .withColumn("corpus", lit(0))
    )
    cumulative = group_and_sort(shards_df, ["corpus"], ["shard"]).running_total(
        "start", col("n_tokens")
    )
    return (
        cumulative.rows().withColumn("start", expr("start - n_tokens")).drop("corpus")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers and includes the EOS token.
    """
    ship_package(spark)
    uri = _uri(Folder(spark, path))
    schema = arrow_schema(_DOCUMENTS_SCHEMA)

    def read_shard(reader: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
        start = 0
        while start < len(reader):
            target_offset = reader.boundaries[start] + BATCH_BYTES // 4
            stop = bisect_left(reader.boundaries, target_offset, start + 1, len(reader))
            offsets, ids = reader.read(start, stop)
            packed = arrays.to_string_array(
                4 * (offsets - offsets[0]), ids.astype("<u4"), pa.binary()
            )
            index_cols = [
                reader.doc_ids(start, stop),
                shard_start + offsets[:-1],
                np.diff(offsets),
            ]
            yield pa.record_batch([*index_cols, packed], schema=schema)
            start = stop

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from read_shard(ShardReader(file), entry["start"])

    shards_df = read_manifest(spark, path).repartitionById(
        get_shuffle_task_count(spark), col("shard")
    )
    return shards_df.mapInArrow(read_shards, _DOCUMENTS_SCHEMA)
