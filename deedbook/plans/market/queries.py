"""Predefined market reports over a folder of input tables.

Unless stated otherwise, a report covers the store's live sales: the latest version of each
transaction that is not deleted, has a valid date and has a price of at least one pound.
"""

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators.current import live_sales
from deedbook.plans.inputs import monthly_sales, recorded_sales, read_stored_sales
from deedbook.plans.market import (
    activity,
    indices,
    prices,
    resales,
    revisions,
    valuation,
)
from deedbook.sources.scratch import materialise
from deedbook.sources.tables import read_table


def _materialise_live_sales(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Materialise `price` and `columns` of the live sales for reports that scan them repeatedly."""
    return materialise(read_stored_sales(spark, folder).select("price", *columns))


def monthly_price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales volume and price statistics per district, month and property type."""
    return prices.compute_monthly_trends(
        _materialise_live_sales(spark, folder, "district", "sale_month", "ptype")
    )


def annual_price_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Rank outcodes within each year by median price growth."""
    return prices.rank_outcodes_by_growth(
        _materialise_live_sales(spark, folder, "outcode", "sale_year")
    )


def new_build_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Report the price premium of new builds over comparable established homes."""
    sales = _materialise_live_sales(
        spark, folder, "district", "sale_year", "ptype", "old_new"
    )
    return prices.compute_new_build_premiums(sales)


def top_sales_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-priced sales per district and year."""
    return prices.get_top_sales_by_price(read_stored_sales(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices far from their peer group's median, such as nominal amounts and typos."""
    sales = _materialise_live_sales(
        spark, folder, "tran_uid", "property_id", "district", "sale_year", "ptype"
    )
    return prices.find_price_outliers(sales)


def bulk_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Find blocks of properties in `sale_records` that were sold together for a single price."""
    return prices.find_block_purchases(recorded_sales(spark, folder))


def rolling_market_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled monthly series per district, with trailing 12-month metrics."""
    return activity.compute_rolling_activity(read_stored_sales(spark, folder))


def regional_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report annual market size and sales mix, from country level down to outcode level."""
    return activity.rollup_by_area(read_stored_sales(spark, folder))


def registration_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late sales arrive in the monthly files, to gauge how complete recent months are."""
    return activity.compute_registration_delays(monthly_sales(spark, folder))


def price_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each monthly file revises the counts, totals and medians of earlier months."""
    return revisions.compute_price_revisions(
        read_stored_sales(spark, folder), monthly_sales(spark, folder)
    )


def repeat_sale_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each resale with the property's previous sale, adding the holding period and return."""
    transactions = read_table(spark, folder, "stored_transactions")
    return resales.compute_resale_returns(live_sales(transactions), like=transactions)


def holding_period_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate holding period survival per property type, censoring owners who have not sold."""
    sales = live_sales(read_table(spark, folder, "stored_transactions"))
    return resales.compute_holding_survival(
        materialise(sales.select("property_id", "sale_date", "doc_id", "ptype"))
    )


def comparable_sales_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Value each sale from the trailing year's sales of the same property type and outcode."""
    sales = _materialise_live_sales(
        spark, folder, "tran_uid", "property_id", "outcode", "ptype", "sale_date"
    )
    return valuation.value_by_comparables(sales)


def indexed_property_values(spark: SparkSession, folder: str) -> DataFrame:
    """Value each property by indexing its latest sale price to its county's median price."""
    sales = _materialise_live_sales(
        spark, folder, "doc_id", "property_id", "county", "sale_date", "sale_year"
    )
    return valuation.value_by_county_index(sales)


def mix_adjusted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an annual county price index adjusted for the district and property type mix."""
    return indices.compute_laspeyres_index(read_stored_sales(spark, folder))


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an annual county index to the price changes of properties sold more than once."""
    transactions = read_table(spark, folder, "stored_transactions")
    return indices.compute_repeat_sales_index(
        read_stored_sales(spark, folder), like=transactions
    )


def location_time_price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate prices per outcode, year and property type that are stable for small samples."""
    return indices.fit_log_price_model(read_stored_sales(spark, folder))
