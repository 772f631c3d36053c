"""Merge and upsert jobs that modify stored rows, unlike a regular append-only update.

Each writes a new version of a table. The old one stays readable until the batch is committed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from deedbook.functions.keys import has_usable_outcode, parse_key
from deedbook.operators.cleaning import Region, with_key
from deedbook.operators.current import current_transactions
from deedbook.operators.matching import match_keys, select_preferred_properties
from deedbook.operators.numbering import advance_counters, generate_property_ids
from deedbook.operators.parsing import SHORT_OUTCODE, parse_region, filter_rejected
from deedbook.operators.skew import prefilter_by_keys, salted_join, anti_join_by_key
from deedbook.plans.loading.changes import (
    STORED_SALE_COLUMNS,
    load_high_water_marks,
    with_doc_ids,
)
from deedbook.plans.loading.jobs import ingest_parsed_lines
from deedbook.plans.loading.rules import LoadRules
from deedbook.schema import ADDRESS_FIELDS, LOCATION_FIELDS
from deedbook.sources.scratch import materialise
from deedbook.sources.store import LAST_DOC_ID, PropertyStore

# Merge watermark: up to this doc_id, the table has one row per transaction and no deletion records.
_MERGED_THROUGH_KEY = "merged_through"


def _merge_transactions(
    transactions: DataFrame, incoming: DataFrame, merged_through: int | None
) -> DataFrame:
    """Return the current rows, shuffling already merged rows only if they have newer records."""
    is_merged = (
        lit(False) if merged_through is None else col("doc_id") <= merged_through
    )
    unmerged = transactions.filter(~is_merged).unionByName(
        incoming, allowMissingColumns=True
    )
    if merged_through is None:
        return current_transactions(unmerged).filter("record_stat <> 'D'")
    latest = materialise(current_transactions(unmerged))
    unchanged = anti_join_by_key(
        transactions.filter(is_merged), latest, "tran_uid", latest.count()
    )
    return unchanged.unionByName(
        latest.filter("record_stat <> 'D'"), allowMissingColumns=True
    )


def merge_corrections(store: PropertyStore, name: str, lines: DataFrame) -> None:
    """Apply added, changed and deleted records, leaving one current row per transaction.

    The last record wins, so a change to an unknown transaction inserts it and a record after a
    deletion restores it. No properties are created: a sale with no stored key gets a null ID.
    """
    if store.is_finished(name):
        return
    sales, rejects = ingest_parsed_lines(
        parse_region(lines, Region()), LoadRules(), store
    )
    batch = store.begin(name)
    sales, sale_count = with_doc_ids(sales, store, batch, file_by_file=True)
    candidates = prefilter_by_keys(
        with_key(store.properties()), sales, "property_key", sale_count
    )
    id_lookup = select_preferred_properties(candidates).select(
        "property_key", "property_id"
    )
    sales_with_ids = salted_join(
        sales, id_lookup, ["property_key"], "left", spread_by="seq"
    )
    incoming = sales_with_ids.selectExpr(*STORED_SALE_COLUMNS)
    merged = _merge_transactions(
        store.transactions(), incoming, batch.notes.get(_MERGED_THROUGH_KEY)
    )
    batch.notes[_MERGED_THROUGH_KEY] = batch.notes[LAST_DOC_ID]
    batch.replace("transactions", merged)
    batch.append("quarantine", rejects)
    batch.commit()


def _find_address_changes(
    sales: DataFrame, candidates: DataFrame, starts: DataFrame
) -> DataFrame:
    """Return a property row for each sale key that is new or whose location fields changed."""
    location_changed_sql = " OR ".join(
        f"{name} <> stored.{name}" for name in LOCATION_FIELDS
    )
    keys = match_keys(sales, candidates, F.min("doc_id").alias("doc_id"))
    changed = keys.filter(f"stored IS NULL OR {location_changed_sql}")
    changed_with_ids = generate_property_ids(
        changed, starts, "first_seq", isnull("stored"), like=sales
    )
    return changed_with_ids.withColumns(parse_key()).selectExpr(
        "coalesce(stored.doc_id, doc_id) AS doc_id",
        "coalesce(stored.property_id, new_id) AS property_id",
        *ADDRESS_FIELDS,
        "outcode",
        "id_number",
        "IF(stored IS NULL, 'inserted', 'updated') AS outcome",
    )


def upsert_addresses(store: PropertyStore, name: str, lines: DataFrame) -> None:
    """Update existing properties from their last sale record and insert new ones.

    IDs never change. Inserted and updated rows are also recorded in `address_changes`.
    """
    if store.is_finished(name):
        return
    sales, rejects = ingest_parsed_lines(
        parse_region(lines, Region()), LoadRules(), store
    )
    short_outcode_sales = sales.filter(~has_usable_outcode()).withColumn(
        "reason", lit(SHORT_OUTCODE)
    )
    batch = store.begin(name)
    sales, sale_count = with_doc_ids(sales.filter(has_usable_outcode()), store, batch)
    properties = store.properties()
    counters = store.counters()

    candidates = prefilter_by_keys(
        with_key(properties), sales, "property_key", sale_count
    )
    high_water_marks = load_high_water_marks(store, batch)
    batch.append(
        "address_changes", _find_address_changes(sales, candidates, high_water_marks)
    )
    changes = batch.written("address_changes")

    unchanged = properties.join(changes.select("doc_id"), "doc_id", "left_anti")
    upserted = changes.select("doc_id", "property_id", *ADDRESS_FIELDS)
    batch.replace(
        "properties", unchanged.unionByName(upserted, allowMissingColumns=True)
    )
    batch.replace("counters", advance_counters(counters, changes))
    batch.append(
        "quarantine", rejects.unionByName(filter_rejected(short_outcode_sales))
    )
    batch.commit()
