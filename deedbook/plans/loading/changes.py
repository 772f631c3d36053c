"""Compute the change set that a batch of sales adds to the store.

Sales are aggregated to one row per key before matching and ID generation. Only the final join,
which attaches a property ID to each sale, processes every sale again.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    unix_date,
    when,
)

from deedbook.functions.keys import has_usable_outcode, parse_key
from deedbook.operators.cleaning import with_key
from deedbook.operators.matching import (
    sale_date_order,
    filter_by_postcodes,
    match_keys,
    build_postcode_manifest,
)
from deedbook.operators.numbering import (
    advance_counters,
    parse_id_numbers,
    generate_property_ids,
)
from deedbook.operators.ordering import group_and_sort
from deedbook.operators.parsing import QUARANTINE_COLUMNS, SHORT_OUTCODE
from deedbook.operators.skew import find_hot_keys, prefilter_by_keys, salted_join
from deedbook.plans.loading.rules import (
    AddressSource,
    LoadRules,
    LookupScope,
    NumberingStart,
)
from deedbook.schema import ADDRESS_FIELDS, LOCATION_FIELDS, TRANSACTION_FIELDS
from deedbook.sources.batches import Batch
from deedbook.sources.scratch import materialise
from deedbook.sources.store import LAST_DOC_ID, PropertyStore

# Maximum `seq` range that is mapped to `doc_id` by offset, which preserves its gaps.
_MAX_SEQ_SPAN = 1 << 48
# Loaded transactions keep their source line number and key for lineage. Those from a monthly file
# also keep the location given in that file, which their property may inherit in a retraction.
STORED_SALE_COLUMNS = (
    "doc_id",
    "property_id",
    *TRANSACTION_FIELDS,
    *("seq", "file_month", "property_key"),
    *(
        f"IF(file_month IS NULL, NULL, {name}) AS sold_{name}"
        for name in LOCATION_FIELDS
    ),
)


@dataclass(frozen=True)
class ChangeSet:
    """A batch's rows to append, updated counters and dropped sales."""

    properties: DataFrame
    transactions: DataFrame
    counters: DataFrame
    dropped: DataFrame


def _with_sequential_doc_ids(
    sales: DataFrame, last_id: int, order: Sequence[str]
) -> DataFrame:
    ordered = group_and_sort(sales.withColumn("_all", lit(0)), ["_all"], order)
    numbered = ordered.running_total("doc_id", lit(1)).rows().drop("_all")
    return materialise(numbered.withColumn("doc_id", col("doc_id") + last_id))


def with_sorted_doc_ids(
    sales: DataFrame, store: PropertyStore, batch: Batch, *order: str
) -> DataFrame:
    """Assign consecutive `doc_id` values in the given sort order, after the last stored one."""
    last_id = store.last_doc_id()
    numbered = _with_sequential_doc_ids(sales, last_id, order)
    batch.notes[LAST_DOC_ID] = last_id + numbered.count()
    return numbered


def number_after(
    sales: DataFrame, last_id: int, file_by_file: bool
) -> tuple[DataFrame, int, int]:
    """Assign `doc_id` values above `last_id` in arrival order.

    Each file's `seq` is offset past the previous file, which only requires collecting one summary
    row per file. If the gaps in `seq` are too wide for that, the sales are sorted and numbered
    consecutively instead. Both methods are deterministic for the same input rows.

    Returns the sales, their row count and the highest `doc_id`.
    """
    file_key = col("file_month") if file_by_file else lit(None).cast("date")
    file_stats = (
        sales.groupBy(file_key).agg(F.count("*"), F.min("seq"), F.max("seq")).collect()
    )
    sale_count = sum(count for _, count, _, _ in file_stats)
    if sum(max_seq - min_seq for _, _, min_seq, max_seq in file_stats) > _MAX_SEQ_SPAN:
        order = ["file_month", "seq"] if file_by_file else ["seq"]
        return (
            _with_sequential_doc_ids(sales, last_id, order),
            sale_count,
            last_id + sale_count,
        )

    doc_id_exprs = []
    for month, _, min_seq, max_seq in sorted(
        file_stats, key=lambda row: row[0] or date.min
    ):
        doc_id_exprs.append(
            when(
                file_key.eqNullSafe(month), expr(f"seq - ({min_seq}L) + {last_id + 1}L")
            )
        )
        last_id += max_seq - min_seq + 1
    return (
        sales.withColumn("doc_id", coalesce(*doc_id_exprs, "seq")),
        sale_count,
        last_id,
    )


def with_doc_ids(
    sales: DataFrame, store: PropertyStore, batch: Batch, file_by_file: bool = False
) -> tuple[DataFrame, int]:
    """Assign `doc_id` values in arrival order, after the last stored one.

    Returns the sales and their row count.
    """
    sales, sale_count, batch.notes[LAST_DOC_ID] = number_after(
        sales, store.last_doc_id(), file_by_file
    )
    return sales, sale_count


def load_high_water_marks(store: PropertyStore, batch: Batch) -> DataFrame:
    """Return the greater of the counter and the highest stored ID number for each outcode.

    Stored IDs are scanned only once per store, and their maxima are saved to `id_marks`. Every ID
    issued after that advances a counter, so later batches need only those two small tables.
    """
    if store.has("id_marks"):
        return advance_counters(store.counters(), store.read("id_marks"))
    id_numbers = parse_id_numbers(store.properties())
    high_water_marks = id_numbers.groupBy("outcode").agg(
        F.max("id_number").alias("id_number")
    )
    batch.replace("id_marks", high_water_marks)
    return advance_counters(store.counters(), id_numbers)


def _address_order(rules: LoadRules) -> Column:
    order = (
        sale_date_order()
        if rules.address_from == AddressSource.NEWEST_SALE
        else col("seq")
    )
    return struct(-unix_date("file_month"), order) if rules.file_by_file else order


def assign_ids_to_keys(
    sales: DataFrame, candidates: DataFrame, start_counters: DataFrame, rules: LoadRules
) -> DataFrame:
    """Return one row per property key in `sales` with its `property_id`, or null if dropped.

    Keys that match a property in `candidates` reuse its ID and location. The rest get new IDs,
    continuing from `start_counters` in order of first sale.
    """
    keys = match_keys(
        sales,
        candidates,
        F.min("doc_id").alias("doc_id"),
        F.min("file_month").alias("file_month"),
        newest=_address_order(rules),
    )
    is_new = isnull("stored") & has_usable_outcode(rules.min_outcode_length)
    matched = keys.select(
        "property_key",
        "outcode",
        "doc_id",
        "file_month",
        "sale_count",
        "stored.property_id",
        is_new.alias("is_new"),
        *(
            expr(f"coalesce(stored.{name}, {name}) AS {name}")
            for name in LOCATION_FIELDS
        ),
    )
    numbered = generate_property_ids(
        matched, start_counters, "doc_id", col("is_new"), like=sales
    )
    return numbered.withColumn("property_id", coalesce("property_id", "new_id")).drop(
        "new_id"
    )


def property_rows(assignments: DataFrame) -> DataFrame:
    """Build one property row per new key. Matched properties are never rewritten."""
    new_keys = assignments.filter("is_new").withColumns(parse_key())
    return new_keys.select("doc_id", "property_id", *ADDRESS_FIELDS, "file_month")


def _join_by_key(
    sales: DataFrame, sales_subset: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Join `sales_subset` to `keys` on the property key, salting only if `sales` is skewed.

    A key can be hot only if its outcode is, and ID generation has already run that check.
    """
    if not find_hot_keys(sales, ["outcode"]):
        return sales_subset.join(keys, "property_key", how)
    return salted_join(
        sales_subset, keys, ["property_key"], how, spread_by="seq", like=sales
    )


def transaction_rows(sales: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build one transaction row per sale whose key has a matched or new property ID."""
    property_ids = assignments.filter("property_id IS NOT NULL").select(
        "property_key", "property_id"
    )
    return _join_by_key(sales, sales, property_ids, "inner").selectExpr(
        *STORED_SALE_COLUMNS
    )


def build_dropped_sales_quarantine(
    sales: DataFrame, assignments: DataFrame, rules: LoadRules
) -> DataFrame:
    """Build quarantine rows for unmatched sales whose outcode is too short for a new ID."""
    dropped = sales.filter(~has_usable_outcode(rules.min_outcode_length))
    if rules.lookup != LookupScope.NONE and rules.min_outcode_length:
        unmatched_keys = assignments.filter("property_id IS NULL").select(
            "property_key"
        )
        dropped = _join_by_key(sales, dropped, unmatched_keys, "left_semi")
    return dropped.withColumn("reason", lit(SHORT_OUTCODE)).select(*QUARANTINE_COLUMNS)


def plan_changes(
    store: PropertyStore,
    batch: Batch,
    sales: DataFrame,
    rules: LoadRules,
    manifest: DataFrame | None = None,
) -> ChangeSet:
    """Assign IDs to the sales, write the assignments to the batch, and build the change set.

    `sales` is scanned several times, so it should already be materialised.
    """
    sales, sale_count = with_doc_ids(sales, store, batch, rules.file_by_file)
    properties = store.properties()
    counters = store.counters()

    lookup_properties = (
        properties.limit(0) if rules.lookup == LookupScope.NONE else properties
    )
    candidates = prefilter_by_keys(
        with_key(lookup_properties), sales, "property_key", sale_count
    )
    if rules.lookup == LookupScope.POSTCODE:
        manifest = build_postcode_manifest(sales) if manifest is None else manifest
        candidates = filter_by_postcodes(candidates, manifest, like=properties)
    use_counters = rules.number_after == NumberingStart.COUNTER
    start_counters = counters if use_counters else load_high_water_marks(store, batch)

    batch.append(
        "assignments", assign_ids_to_keys(sales, candidates, start_counters, rules)
    )
    assignments = batch.written("assignments")
    return ChangeSet(
        properties=property_rows(assignments),
        transactions=transaction_rows(sales, assignments),
        counters=advance_counters(counters, assignments),
        dropped=build_dropped_sales_quarantine(sales, assignments, rules),
    )
