"""Corpus table schemas and the document column helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from deedbook.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of the `CORPUS_SCHEMAS` tables from `<data_dir>/<table_name>.parquet`."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, any extra columns and the sanitized, non-null `text`."""
    return docs.select(
        col("doc_id").cast("bigint"), *extra_cols, sanitize_text().alias("text")
    )


def row_key() -> Column:
    """Build a row key from `doc_id` and a hash of `text`. Unlike `doc_id`, it is never null."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(sanitize_text()))
    )


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")
