"""Idempotent repairs for store inconsistencies caused by reruns and concurrent writers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    max_by,
    min_by,
    when,
)

from deedbook.operators.cleaning import with_key
from deedbook.operators.current import get_current_properties
from deedbook.operators.matching import select_preferred_properties
from deedbook.operators.numbering import (
    advance_counters,
    compute_high_water_marks,
    parse_id_numbers,
    generate_property_ids,
)
from deedbook.operators.skew import salted_join
from deedbook.schema import TRANSACTION_FIELDS
from deedbook.sources.batches import Batch
from deedbook.sources.scratch import materialise
from deedbook.sources.store import PropertyStore


def remove_copies(store: PropertyStore) -> None:
    """Deduplicate identical transactions, keeping the latest with the group size as `copy_count`.

    Rows that differ in any field, such as real corrections, are kept. Counts accumulate over runs.
    """
    transactions = store.transactions()
    dedup_columns = ("property_id", *TRANSACTION_FIELDS)
    lineage_columns = [
        c
        for c in transactions.columns
        if c not in (*dedup_columns, "doc_id", "copy_count")
    ]
    has_copy_count = "copy_count" in transactions.columns
    copy_count = coalesce("copy_count", lit(1)) if has_copy_count else lit(1)
    aggregated = transactions.groupBy(*dedup_columns).agg(
        F.max("doc_id").alias("doc_id"),
        F.sum(copy_count).alias("copy_count"),
        *(max_by(column, "doc_id").alias(column) for column in lineage_columns),
    )
    deduplicated = aggregated.select(
        "doc_id", *dedup_columns, "copy_count", *lineage_columns
    )
    store.save("remove-copies", transactions=deduplicated)


def retire_ids(store: PropertyStore, batch: Batch, id_mapping: DataFrame) -> None:
    """Remap transactions from each `property_id` to its `surviving_id` and record the retired IDs.

    A transaction's `old_property_id` keeps its original ID across repeated remappings.
    """
    retired = id_mapping.filter("property_id <> surviving_id").select(
        "property_id", "surviving_id"
    )
    batch.append("retired_ids", retired)
    transactions = store.transactions()
    retired = batch.written("retired_ids")
    original_id = coalesce(
        *{"old_property_id"} & set(transactions.columns), "property_id"
    )
    remapped = (
        salted_join(transactions, retired, ["property_id"], "left", spread_by="doc_id")
        .withColumn("old_property_id", original_id)
        .withColumn("property_id", coalesce("surviving_id", "property_id"))
    )
    batch.replace("transactions", remapped.drop("surviving_id"))


def merge_duplicates(store: PropertyStore) -> None:
    """Keep one property ID per key and remap the other IDs' transactions to it.

    `retired_ids` maps each retired ID to its surviving ID, and every transaction keeps its
    original ID in `old_property_id`.
    """
    properties = store.properties()
    current = with_key(materialise(get_current_properties(properties)))
    batch = store.begin("merge-duplicates")
    batch.replace(
        "properties", select_preferred_properties(current).select(*properties.columns)
    )

    surviving_ids = with_key(batch.written("properties")).selectExpr(
        "property_key", "property_id AS surviving_id"
    )
    retire_ids(
        store,
        batch,
        salted_join(current, surviving_ids, ["property_key"], spread_by="doc_id"),
    )
    batch.commit()


def _find_id_collisions(
    keyed_properties: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find keys that share a property ID; `came_later` flags all but the first key for each ID."""
    id_key_pairs = materialise(
        keyed_properties.groupBy("property_id", "property_key").agg(
            F.min("doc_id").alias("first_doc_id"),
            min_by("outcode", "doc_id").alias("outcode"),
        )
    )
    transaction_counts = transactions.groupBy("property_id").agg(
        count("*").alias("transactions_in_doubt")
    )
    colliding_ids = (
        id_key_pairs.groupBy("property_id")
        .agg(F.min("first_doc_id").alias("first_claim"), count("*").alias("claims"))
        .filter("claims > 1")
        .join(transaction_counts, "property_id", "left")
        .fillna({"transactions_in_doubt": 0})
    )
    return salted_join(
        id_key_pairs, colliding_ids, ["property_id"], spread_by="first_doc_id"
    ).selectExpr(
        *id_key_pairs.columns,
        "transactions_in_doubt",
        "first_doc_id > first_claim AS came_later",
    )


def reissue_colliding_ids(store: PropertyStore) -> DataFrame:
    """Assign new IDs to all but the first address sharing an ID, and return all addresses involved.

    Transactions keep the old ID, since there is no way to tell which address they belong to.
    """
    properties = store.properties()
    counters = store.counters()
    keyed_properties = with_key(properties)
    collisions = materialise(
        _find_id_collisions(keyed_properties, store.transactions())
    )
    high_water_marks = compute_high_water_marks(counters, properties)
    batch = store.begin("reissue-ids")
    batch.append(
        "reissued_ids",
        generate_property_ids(
            collisions, high_water_marks, "first_doc_id", col("came_later")
        ),
    )
    reissued = batch.written("reissued_ids")

    join_keys = ["property_id", "property_key"]
    repaired = salted_join(
        keyed_properties,
        reissued.select(*join_keys, "new_id"),
        join_keys,
        "left",
        spread_by="doc_id",
    ).withColumn("property_id", coalesce("new_id", "property_id"))
    batch.replace("properties", repaired.select(*properties.columns))
    batch.replace("counters", advance_counters(counters, reissued))
    batch.commit()
    return reissued.selectExpr(
        "property_id AS old_property_id",
        "property_key",
        "first_doc_id",
        "coalesce(new_id, property_id) AS property_id",
        "transactions_in_doubt",
    )


def recount(store: PropertyStore) -> DataFrame:
    """Advance each counter to the highest ID number in either table and report its prior state."""
    ids = (
        store.properties()
        .select("property_id")
        .union(store.transactions().select("property_id"))
    )
    id_usage = (
        parse_id_numbers(ids)
        .groupBy("outcode")
        .agg(
            F.max("id_number").alias("highest_number"),
            count_distinct("id_number").alias("numbers_used"),
        )
        .filter("numbers_used > 0")
    )
    saved = col("saved_number")
    highest = col("highest_number")
    counter_state = (
        when(saved.isNull(), "missing")
        .when(saved < highest, "behind")
        .when(saved == highest, "level")
        .otherwise("ahead")
    )
    comparison = (
        store.counters()
        .withColumnRenamed("last_number", "saved_number")
        .join(id_usage, "outcode", "full")
        .fillna(0, ["highest_number", "numbers_used"])
        .withColumns(
            {"last_number": greatest(saved, highest), "counter_state": counter_state}
        )
    )
    batch = store.begin("recount")
    batch.replace("counter_check", comparison)
    report = batch.written("counter_check")
    batch.replace("counters", report.select("outcode", "last_number"))
    batch.commit()
    return report


def compact(store: PropertyStore) -> None:
    """Compact the small files written by monthly batches into a few large ones."""
    store.save(
        "compact",
        properties=store.properties().hint("rebalance"),
        transactions=store.transactions().hint("rebalance"),
    )
