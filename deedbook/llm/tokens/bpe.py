"""Byte-level BPE encoding, decoding and editing of documents, all without a shuffle.

The vocabulary has a fixed size, so it is broadcast. Each worker reuses its copy, including the
cache of encoded words, across tasks.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from deedbook.llm import arrays
from deedbook.llm.tables import select_texts, sanitize_text
from deedbook.llm.tasks import map_columns, ship_package
from deedbook.llm.tokens.vocabulary import Vocabulary

_END_OF_TEXT_OFFSET = (1 << 63) - 1


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary):
    ship_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(vocabulary)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the token `ids` of each text. Null or empty text gives an empty array.

    Special tokens are not supported: text that looks like one is encoded as ordinary text.
    """
    vocab_bc = _broadcast_vocabulary(docs, vocabulary)
    return map_columns(
        select_texts(docs),
        ["text"],
        lambda texts: [vocab_bc.value.encode(texts)],
        "ids ARRAY<INT>",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` to bytes, returning `doc_id` and `decoded`.

    The output is binary because a partial token sequence may end mid-character. A null array
    decodes to empty bytes, and an out-of-vocabulary ID raises an error.
    """
    vocab_bc = _broadcast_vocabulary(encoded_df, vocabulary)
    ids_df = encoded_df.select("doc_id", "ids")
    return map_columns(
        ids_df, ["ids"], lambda ids: [vocab_bc.value.decode(ids)], "decoded BINARY"
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the columns of both `encode` and `decode`, using a single Python worker per task."""
    vocab_bc = _broadcast_vocabulary(docs, vocabulary)

    def encode_decode(texts: pa.Array) -> Sequence:
        ids = vocab_bc.value.encode(texts)
        return ids, vocab_bc.value.decode(ids)

    return map_columns(
        select_texts(docs), ["text"], encode_decode, "ids ARRAY<INT>, decoded BINARY"
    )


def apply_edits(edits_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace code points [`start`, `end`) with `replacement`; return `doc_id` and the new `ids`.

    The result is the same as encoding the edited text, but only the words around the edit are
    re-encoded. A null position means the end of the text, so two null positions append. A null
    replacement deletes the range, and null `ids` are treated as empty text.
    """
    vocab_bc = _broadcast_vocabulary(edits_df, vocabulary)

    def splice_batch(id_lists: pa.Array, *edit_columns: pa.Array) -> Sequence:
        offsets, ids = arrays.flatten(id_lists)
        rows = zip(
            offsets, offsets[1:], *(column.to_pylist() for column in edit_columns)
        )
        return [
            [
                vocab_bc.value.splice(ids[start:stop], *edit)
                for start, stop, *edit in rows
            ]
        ]

    input_df = edits_df.select(
        "doc_id",
        col("ids").cast("array<int>"),
        *(
            coalesce(name, lit(_END_OF_TEXT_OFFSET)).alias(name)
            for name in ("start", "end")
        ),
        sanitize_text("replacement").alias("replacement"),
    )
    return map_columns(input_df, input_df.columns[1:], splice_batch, "ids ARRAY<INT>")
