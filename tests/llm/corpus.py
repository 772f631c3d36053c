"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from deedbook.llm.tables import CORPUS_SCHEMAS
from deedbook.sources.tables import table_path
from tests.builders import make_arrow_table, frame

DOCUMENTS_SCHEMA = CORPUS_SCHEMAS["documents"]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """row row_key key count size score ids rules carried words lines failures kept root tree
    component_id set_key text_key queries language host draw copy position a.b""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)

    def generate_word() -> str:
        letters = "".join(
            "aeioubdklm"[int(digit)] for digit in str(rng.randrange(vocabulary))
        )
        return f"t{letters}" + rng.choices([" ", ". ", ".\n"], [40, 3, 1])[0]

    return "".join(generate_word() for _ in range(num_words)).strip()


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, " \t\r\n\x0b\x0c ", "en", None, 7),
    (4, "One", "en", "a", 3),
    (5, "ONE\n", "en", "b", 4),
    (
        6,
        "İß e\u0301\u00a0日本語。\U0001f600 it's\x00 <|endoftext|> \u2028 x\x1c\x85y  ",
        "ja",
        "b",
        0,
    ),
    (7, LONG_TEXT, "en", "b", len(LONG_TEXT)),
    (8, "x" * 30_000, "en", "b", 30_000),
    *[(9, generate_text(1, 40), "en", "a", 1)] * 3,
    (9, generate_text(2, 40), "en", "b", 1),
    (None, generate_text(2, 40), "en", "a", 1),
    (None, generate_text(3, 40), "en", "a", 1),
    (None, None, None, None, None),
    (-(2**63), generate_text(4, 25), "en", "a", 1),
    (2**63 - 1, generate_text(4, 25), "en", "a", 1),
]


def documents(spark, *texts):
    """Create a documents DataFrame with sequential `doc_id` values starting at 1."""
    return frame(
        spark, [{"text": text, "source": "a"} for text in texts], DOCUMENTS_SCHEMA
    )


def create_edge_case_documents(spark):
    """Return `EDGE_CASE_ROWS` in several partitions, with an extra column per conflicting name."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        frame(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
        .select("*", *extra_columns)
        .repartition(3)
    )


def write_corpus(folder, **rows_by_table) -> str:
    """Write all corpus tables to `folder` as Parquet; unspecified tables are empty."""
    for name, ddl_schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), ddl_schema),
            table_path(folder, name),
        )
    return str(folder)
