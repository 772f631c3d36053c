"""Predefined maintenance jobs over a folder of input tables.

The stored tables in the folder are never modified. New versions are written to `output`, which
defaults to a new path in the shared checkpoint folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators.cleaning import with_key
from deedbook.operators.matching import select_preferred_properties
from deedbook.plans.inputs import read_historical_sales, monthly_sales
from deedbook.plans.loading.jobs import update_store
from deedbook.plans.loading.rules import LoadRules
from deedbook.plans.upkeep import (
    audits,
    change_log,
    merges,
    rekeying,
    repairs,
    retraction,
)
from deedbook.schema import LOCATION_FIELDS, TRANSACTION_FIELDS
from deedbook.sources.store import open_overlay_store
from deedbook.sources.tables import read_table


def apply_record_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the monthly additions, changes and deletions and return the transaction table."""
    store = open_overlay_store(spark, folder, output)
    merges.merge_corrections(
        store, "corrections", read_table(spark, folder, "monthly_lines")
    )
    return store.transactions().select(*TRANSACTION_FIELDS, "file_month", "property_id")


def upsert_property_attributes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the monthly addresses and return every property key with its outcome."""
    store = open_overlay_store(spark, folder, output)
    merges.upsert_addresses(
        store, "addresses", read_table(spark, folder, "monthly_lines")
    )
    outcomes = store.read("address_changes", "addresses").select("doc_id", "outcome")
    return (
        select_preferred_properties(with_key(store.properties()))
        .join(outcomes, "doc_id", "left")
        .select("property_key", "property_id", *LOCATION_FIELDS, "outcome")
        .fillna({"outcome": "unchanged"})
    )


def dedupe_stored_transactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Remove the duplicates appended by reruns and return the transaction table."""
    store = open_overlay_store(spark, folder, output)
    repairs.remove_copies(store)
    return store.transactions()


def merge_duplicate_properties(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the property IDs that share a key and return each transaction's old and new ID."""
    store = open_overlay_store(spark, folder, output)
    repairs.merge_duplicates(store)
    return store.transactions().selectExpr(
        "doc_id",
        "tran_uid",
        "old_property_id",
        "property_id",
        "property_id <> old_property_id AS was_moved",
    )


def repair_id_collisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Issue new IDs where the same ID was assigned to different addresses."""
    return repairs.reissue_colliding_ids(open_overlay_store(spark, folder, output))


def rebuild_counters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild missing or stale counters from the stored IDs."""
    return repairs.recount(open_overlay_store(spark, folder, output))


def rekey_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Migrate the store to standardised keys and return the mapping from old to new IDs."""
    store = open_overlay_store(spark, folder, output)
    rekeying.rekey(store)
    return rekeying.rekeyed_ids(store)


def retract_monthly_file(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    month: date = date(2023, 4, 1),
) -> DataFrame:
    """Load all monthly files, roll one back, and report the effect on each of its keys."""
    store = open_overlay_store(spark, folder, output)
    lines = read_table(spark, folder, "monthly_lines")
    update_store(store, "monthly", lines, LoadRules(file_by_file=True))
    retraction.retract_month(store, month)
    return retraction.report_retracted_keys(store, month)


def store_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return all integrity violations in the store; a consistent store returns no rows."""
    return audits.find_integrity_violations(
        read_table(spark, folder, "stored_properties"),
        read_table(spark, folder, "stored_transactions"),
    )


def reconcile_extract_with_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions that differ between the complete extract and the store."""
    transactions = read_table(spark, folder, "stored_transactions")
    return audits.reconcile_transactions(
        read_historical_sales(spark, folder), transactions
    )


def transaction_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Preview what each monthly record would insert, update or delete, without applying it."""
    transactions = read_table(spark, folder, "stored_transactions")
    return change_log.classify_change_records(
        monthly_sales(spark, folder), transactions
    )
