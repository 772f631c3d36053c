"""Migrate a store from two collections in a document database."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when

from deedbook import schema
from deedbook.operators.numbering import compute_high_water_marks
from deedbook.operators.parsing import BAD_PRICE, filter_rejected
from deedbook.sources.documents import (
    PROPERTY_JSON_FIELDS,
    TRANSACTION_JSON_FIELDS,
    parse_mixed,
)
from deedbook.sources.scratch import materialise
from deedbook.sources.store import PropertyStore
from deedbook.sources.tables import empty_table


def import_documents(
    store: PropertyStore, lines: DataFrame, counters: DataFrame | None = None
) -> None:
    """Initialise an empty store from a JSON-lines dump of property and transaction documents.

    All IDs are preserved, and line order becomes `doc_id` order. The saved `counters`, if any, are
    advanced to the highest ID numbers in either document type, so that no ID is reissued.
    """
    counters = (
        empty_table(store.spark, schema.COUNTERS_SCHEMA)
        if counters is None
        else counters
    )
    is_missing_price = expr("kind = 'transaction' AND price IS NULL")
    documents = materialise(
        parse_mixed(lines)
        .withColumn("reason", coalesce("reason", when(is_missing_price, BAD_PRICE)))
        .withColumn("raw_line", when(isnotnull("reason"), col("raw_line")))
    )
    valid_documents = documents.filter("reason IS NULL").withColumnRenamed(
        "seq", "doc_id"
    )
    store.start_from(
        valid_documents.filter("kind = 'property'").select(
            "doc_id", *PROPERTY_JSON_FIELDS
        ),
        valid_documents.filter("kind = 'transaction'").select(
            "doc_id", *TRANSACTION_JSON_FIELDS
        ),
        compute_high_water_marks(counters, valid_documents),
        quarantine=filter_rejected(documents),
    )
