"""Readers for common query inputs, loaded from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators.cleaning import clean_and_key, with_key
from deedbook.operators.current import get_live_sales_with_addresses
from deedbook.operators.parsing import parse_keyed_sales
from deedbook.sources.tables import read_table

# Default regions for the predefined regional queries.
DEFAULT_COUNTY = "WEST MIDLANDS"
DEFAULT_DISTRICT = "BIRMINGHAM"


def recorded_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean `sale_records`, and add property keys."""
    return clean_and_key(read_table(spark, folder, "sale_records"))


def read_historical_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid `history_lines` into cleaned sales with property keys."""
    return parse_keyed_sales(read_table(spark, folder, "history_lines"))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid `monthly_lines` into cleaned sales with property keys."""
    return parse_keyed_sales(read_table(spark, folder, "monthly_lines"))


def keyed_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Read `stored_properties` and add property keys without cleaning the rows again."""
    return with_key(read_table(spark, folder, "stored_properties"))


def read_stored_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the live sales in `stored_transactions`, joined to their addresses."""
    return get_live_sales_with_addresses(
        read_table(spark, folder, "stored_transactions"),
        read_table(spark, folder, "stored_properties"),
    )
