"""Derive the current state of an append-only store that includes reruns and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, year

from deedbook.functions.dates import truncate_to_month
from deedbook.functions.keys import extract_outcode
from deedbook.operators.cleaning import filter_valid_dates
from deedbook.operators.grouping import last_row_per_group
from deedbook.operators.skew import salted_join
from deedbook.schema import ADDRESS_FIELDS


def current_transactions(transactions: DataFrame) -> DataFrame:
    """Return the latest stored row for each transaction ID, regardless of status."""
    return last_row_per_group(transactions, ["tran_uid"], "doc_id")


def get_current_properties(properties: DataFrame) -> DataFrame:
    """Return the latest stored row for each property ID."""
    return last_row_per_group(properties, ["property_id"], "doc_id")


def filter_sales_with_property_id(sales: DataFrame) -> DataFrame:
    """Return the sales that are linked to a property.

    Merging corrections stores sales at unknown addresses with a null property ID. They count
    towards volume and price statistics, but must not be grouped as one property's history.
    """
    return sales.filter("property_id IS NOT NULL")


def filter_live_sales(current_df: DataFrame) -> DataFrame:
    """Drop deleted, undated and unpriced sales; add `sale_date`, `sale_month` and `sale_year`."""
    live_df = filter_valid_dates(current_df.filter("record_stat <> 'D' AND price >= 1"))
    return live_df.withColumns(
        {"sale_month": truncate_to_month("sale_date"), "sale_year": year("sale_date")}
    )


def live_sales(transactions: DataFrame) -> DataFrame:
    """Return the latest row of each sale if it is live, never falling back to an earlier row."""
    return filter_live_sales(current_transactions(transactions))


def with_addresses(
    df: DataFrame, properties: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the current address and `outcode` to transactions; '' where `has_property` is false."""
    addresses = get_current_properties(properties).select(
        "property_id", *ADDRESS_FIELDS, lit(True).alias("has_property")
    )
    return (
        salted_join(
            df, addresses, ["property_id"], "left", spread_by="doc_id", like=like
        )
        .fillna({**dict.fromkeys(ADDRESS_FIELDS, ""), "has_property": False})
        .withColumn("outcode", extract_outcode("postcode"))
    )


def get_live_sales_with_addresses(
    transactions: DataFrame, properties: DataFrame
) -> DataFrame:
    """Return live sales joined to their addresses, the input to the market reports and models."""
    return with_addresses(live_sales(transactions), properties, like=transactions)
