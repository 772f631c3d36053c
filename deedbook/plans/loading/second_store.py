"""Merge a separately loaded source store whose IDs collide with those of the target store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from deedbook.operators.cleaning import with_key, with_standard_key
from deedbook.operators.grouping import last_row_per_group
from deedbook.operators.matching import select_preferred_properties
from deedbook.operators.numbering import advance_counters, generate_property_ids
from deedbook.operators.parsing import BAD_PRICE, filter_rejected
from deedbook.operators.skew import prefilter_by_keys, salted_join
from deedbook.plans.loading.changes import load_high_water_marks, with_doc_ids
from deedbook.schema import ADDRESS_FIELDS, TRANSACTION_FIELDS
from deedbook.sources.documents import (
    PROPERTY_JSON_FIELDS,
    TRANSACTION_JSON_FIELDS,
    parse_mixed,
)
from deedbook.sources.scratch import materialise
from deedbook.sources.store import PropertyStore

DISPLACED = "displaced"
ORPHAN = "orphan"


def _deduplicate_documents(
    documents: DataFrame, key: str, columns: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return the latest document per key, and quarantine rows for earlier conflicting versions."""
    deduplicated = materialise(last_row_per_group(documents, [key], "seq"))
    latest_values = deduplicated.select(key, struct(*columns).alias("last"))
    joined = salted_join(documents, latest_values, [key], spread_by="seq")
    conflicting = joined.filter(struct(*columns) != col("last"))
    return deduplicated, filter_rejected(
        conflicting.withColumn("reason", lit(DISPLACED))
    )


def _assign_ids(
    store: PropertyStore,
    properties: DataFrame,
    high_water_marks: DataFrame,
    document_count: int,
):
    """Return the target `property_id` and latest address for each key in the source store."""
    stored = prefilter_by_keys(
        with_key(store.properties()), properties, "property_key", document_count
    )
    existing_ids = select_preferred_properties(stored).select(
        "property_key", "property_id"
    )
    keys = (
        properties.groupBy("property_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            max_by(struct("outcode", *ADDRESS_FIELDS), "seq").alias("address"),
        )
        .join(existing_ids, "property_key", "left")
        .select("property_key", "doc_id", "address.*", "property_id")
        .withColumn("is_new", isnull("property_id"))
    )
    keys_with_ids = generate_property_ids(
        keys, high_water_marks, "doc_id", col("is_new"), like=properties
    )
    return keys_with_ids.withColumn("property_id", coalesce("property_id", "new_id"))


def _with_outcomes(
    store: PropertyStore, sales: DataFrame, id_mapping: DataFrame, document_count: int
) -> DataFrame:
    stored = prefilter_by_keys(store.transactions(), sales, "tran_uid", document_count)
    existing_uids = stored.selectExpr("tran_uid", "true AS is_known").distinct()
    sales = sales.withColumnRenamed("property_id", "source_id")
    mapped = salted_join(sales, id_mapping, ["source_id"], "left", spread_by="seq")
    outcome = (
        when(col("is_known"), "known")
        .when(isnull("property_id"), ORPHAN)
        .when(isnull("price"), BAD_PRICE)
        .otherwise("appended")
    )
    return mapped.join(existing_uids, "tran_uid", "left").withColumn("outcome", outcome)


def merge_store(store: PropertyStore, name: str, lines: DataFrame) -> None:
    """Merge another store's JSON documents: match properties by key and append new transactions.

    Unmatched keys become new properties. `merged_ids` maps source IDs to target IDs, and
    `merged_transactions` records the outcome of each source transaction.
    """
    if store.is_finished(name):
        return
    parsed = materialise(parse_mixed(lines))
    batch = store.begin(name)
    documents, document_count = with_doc_ids(parsed, store, batch)
    properties, displaced_properties = _deduplicate_documents(
        documents.filter("kind = 'property'"), "property_id", PROPERTY_JSON_FIELDS
    )
    sales, displaced_sales = _deduplicate_documents(
        documents.filter("kind = 'transaction'"), "tran_uid", TRANSACTION_JSON_FIELDS
    )

    properties = (with_standard_key if store.has_standard_keys() else with_key)(
        properties
    )
    keys = materialise(
        _assign_ids(
            store, properties, load_high_water_marks(store, batch), document_count
        )
    )
    source_ids = properties.selectExpr("property_id AS source_id", "property_key")
    id_mapping = salted_join(source_ids, keys, ["property_key"], spread_by="source_id")
    batch.append("merged_ids", id_mapping.select("source_id", "property_id", "is_new"))
    id_mapping = batch.written("merged_ids")
    sales = materialise(_with_outcomes(store, sales, id_mapping, document_count))
    rejected = sales.filter(col("outcome").isin(ORPHAN, BAD_PRICE))
    rejected = rejected.withColumn("reason", col("outcome"))

    batch.append(
        "properties", keys.filter("is_new").select("doc_id", *PROPERTY_JSON_FIELDS)
    )
    batch.append(
        "transactions",
        sales.filter("outcome = 'appended'").select("doc_id", *TRANSACTION_JSON_FIELDS),
    )
    batch.append(
        "merged_transactions",
        sales.select(*TRANSACTION_FIELDS, *id_mapping.columns, "outcome"),
    )
    batch.replace("counters", advance_counters(store.counters(), keys))
    quarantined = (
        filter_rejected(parsed)
        .union(displaced_properties)
        .union(displaced_sales)
        .union(filter_rejected(rejected))
    )
    batch.append("quarantine", quarantined)
    batch.commit()
