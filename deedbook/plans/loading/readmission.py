"""Reprocess sales that were quarantined for a missing postcode."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct

from deedbook.functions.csv_fields import is_well_formed
from deedbook.functions.keys import has_usable_outcode
from deedbook.operators.cleaning import clean_sales, with_key, with_standard_key
from deedbook.operators.matching import property_preference_order
from deedbook.operators.parsing import SHORT_OUTCODE, parse_lines, filter_rejected
from deedbook.operators.skew import salted_join
from deedbook.plans.loading.changes import STORED_SALE_COLUMNS, with_sorted_doc_ids
from deedbook.schema import TOWN_ADDRESS_FIELDS
from deedbook.sources.documents import parse_envelopes
from deedbook.sources.scratch import materialise
from deedbook.sources.store import PropertyStore


def _reparse_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Parse sales from quarantined CSV extract lines or JSON envelopes from a staged update."""
    is_extract_line = is_well_formed(col("raw_line"))
    csv_sales = clean_sales(parse_lines(lines.filter(is_extract_line)))
    return csv_sales.union(
        parse_envelopes(lines.filter(~is_extract_line)).select(*csv_sales.columns)
    )


def _find_unambiguous_properties(properties: DataFrame) -> DataFrame:
    """Return the preferred property for each address that has only one outcode within its town."""
    preferred = max_by(
        struct("property_id", "property_key"), property_preference_order()
    )
    return (
        with_key(properties)
        .filter(has_usable_outcode())
        .filter("paon <> '' AND street <> '' AND town_city <> ''")
        .groupBy(*TOWN_ADDRESS_FIELDS)
        .agg(
            preferred.alias("preferred"),
            expr("min(outcode) = max(outcode) AS is_certain"),
        )
        .filter("is_certain")
        .select(*TOWN_ADDRESS_FIELDS, "preferred.*")
    )


def readmit_sales(store: PropertyStore, name: str) -> None:
    """Load quarantined sales with no postcode whose address unambiguously matches a property.

    No properties are created, and unmatched lines stay in quarantine for a later retry.
    Transactions that are already in the store also stay in quarantine, so that an older version
    cannot override the stored one.
    """
    if store.is_finished(name):
        return
    quarantine = store.read("quarantine")
    is_missing_postcode = col("reason") == SHORT_OUTCODE
    sales = _reparse_quarantined_lines(
        quarantine.filter(is_missing_postcode).drop("reason")
    )
    if store.has_standard_keys():
        sales = with_standard_key(sales).select(*sales.columns)
    sales = materialise(sales)

    property_lookup = _find_unambiguous_properties(store.properties())
    stored_uids = (
        store.transactions().selectExpr("tran_uid", "true AS is_stored").distinct()
    )
    sales_with_ids = salted_join(
        sales, property_lookup, TOWN_ADDRESS_FIELDS, "left", spread_by="seq"
    )
    flagged_sales = materialise(
        salted_join(
            sales_with_ids,
            stored_uids,
            ["tran_uid"],
            "left",
            spread_by="seq",
            like=sales,
        )
    )
    is_admitted = expr("property_id IS NOT NULL AND is_stored IS NULL")
    rejects = flagged_sales.filter(~is_admitted).withColumn(
        "reason", lit(SHORT_OUTCODE)
    )

    batch = store.begin(name)
    # Lines from different batches can share a `seq`, so use `raw_line` as a tiebreaker.
    sort_columns = ("file_month", "seq", "raw_line")
    admitted = with_sorted_doc_ids(
        flagged_sales.filter(is_admitted), store, batch, *sort_columns
    )
    batch.append("transactions", admitted.selectExpr(*STORED_SALE_COLUMNS))
    batch.replace(
        "quarantine",
        quarantine.filter(~is_missing_postcode).unionByName(filter_rejected(rejects)),
    )
    batch.commit()
