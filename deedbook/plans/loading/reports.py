"""Load reports built from the tables that each load wrote."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from deedbook.functions.keys import extract_id_prefix, parse_key, extract_outcode
from deedbook.functions.prices import total
from deedbook.operators.numbering import with_last_number
from deedbook.operators.skew import salted_join
from deedbook.schema import ADDRESS_FIELDS, LOCATION_FIELDS, TRANSACTION_FIELDS
from deedbook.sources.store import PropertyStore


def report_loaded_sales(store: PropertyStore, batch: str) -> DataFrame:
    """Return the transactions of a historical load, joined to their property addresses."""
    addresses = store.read("properties", batch).select("property_id", *ADDRESS_FIELDS)
    sales = store.read("transactions", batch)
    return salted_join(sales, addresses, ["property_id"], spread_by="seq").select(
        "seq", "property_id", *TRANSACTION_FIELDS, *ADDRESS_FIELDS
    )


def report_property_totals(store: PropertyStore) -> DataFrame:
    """Return each property that has sales, with its `sale_count` and `total_price`."""
    totals = (
        store.transactions()
        .groupBy("property_id")
        .agg(count("*").alias("sale_count"), total().alias("total_price"))
    )
    return store.properties().join(totals, "property_id")


def report_appended_sales(store: PropertyStore, batch: str) -> DataFrame:
    """Return the transactions of an update, with location columns set only for new properties."""
    assignments = store.read("assignments", batch).selectExpr(
        "property_key",
        "is_new",
        *(f"IF(is_new, {name}, NULL) AS {name}" for name in LOCATION_FIELDS),
    )
    sales = store.read("transactions", batch)
    return salted_join(sales, assignments, ["property_key"], spread_by="seq").select(
        "seq",
        "property_key",
        "property_id",
        "is_new",
        *TRANSACTION_FIELDS,
        *LOCATION_FIELDS,
    )


def report_updated_keys(store: PropertyStore, batch: str) -> DataFrame:
    """Return the keys that received transactions in an update, with the current outcode counter."""
    assignments = store.read("assignments", batch).filter("property_id IS NOT NULL")
    return with_last_number(assignments, store.counters(), "property_key").select(
        "property_key",
        "property_id",
        "is_new",
        *LOCATION_FIELDS,
        col("sale_count").alias("sales_added"),
        "last_number",
    )


def report_growth_since(store: PropertyStore, baseline_doc_id: int) -> DataFrame:
    """Summarise the properties and transactions added after `baseline_doc_id`, per outcode."""
    is_after_baseline = col("doc_id") > baseline_doc_id
    sale_totals = (
        store.transactions()
        .filter(is_after_baseline)
        .groupBy(parse_key()["outcode"].alias("outcode"))
        .agg(count("*").alias("transactions_added"), total().alias("price_added"))
    )
    property_counts = (
        store.properties()
        .filter(is_after_baseline)
        .groupBy(extract_outcode("postcode").alias("outcode"))
        .count()
    )
    return (
        sale_totals.join(property_counts, "outcode", "left")
        .join(store.counters(), "outcode", "left")
        .selectExpr(
            "outcode",
            "coalesce(count, 0) AS properties_added",
            "transactions_added",
            "price_added",
            "greatest(last_number, 0) AS last_number",
        )
    )


def report_counter_usage(store: PropertyStore) -> DataFrame:
    """Return each counter with the stored property and transaction counts for its ID prefix."""
    usage = store.counters()
    tables = {
        "property_count": store.properties(),
        "transaction_count": store.transactions(),
    }
    for count_column, df in tables.items():
        counts = df.groupBy(extract_id_prefix().alias("outcode")).agg(
            count("*").alias(count_column)
        )
        usage = usage.join(counts, "outcode", "left")
    return usage.fillna(0, list(tables))
