"""Predefined data quality reports over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans.inputs import monthly_sales, recorded_sales
from deedbook.plans.quality import drift, duplicates, fields, mending
from deedbook.sources.batches import TableSet
from deedbook.sources.tables import read_table


def field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all 16 raw fields before any cleaning."""
    return fields.profile_fields(read_table(spark, folder, "sale_records"))


def field_rule_violations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return the values that violate validation rules not enforced during a load."""
    tables = TableSet.at(spark, output, "violations")
    tables.save(
        "check", violations=fields.find_rule_violations(recorded_sales(spark, folder))
    )
    return tables.read("violations")


def missing_address_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each combination of missing key fields per district."""
    return fields.missing_parts(recorded_sales(spark, folder))


def ambiguous_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys that are probably shared by different properties."""
    return duplicates.find_conflicting_keys(recorded_sales(spark, folder))


def address_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find keys for the same property that differ only in case, spacing or full stops."""
    return duplicates.find_spelling_variants(recorded_sales(spark, folder))


def similar_address_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of stored properties that are likely duplicates caused by a street typo."""
    return duplicates.find_street_typo_pairs(
        read_table(spark, folder, "stored_properties")
    )


def double_registered_sales(
    spark: SparkSession, folder: str, page_size: int | None = None
) -> DataFrame:
    """Find sales that were registered under more than one transaction ID."""
    return duplicates.find_duplicate_registrations(
        recorded_sales(spark, folder), page_size
    )


def recover_missing_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a postcode for each sale that a load would drop for lacking one."""
    return mending.propose_missing_postcodes(recorded_sales(spark, folder))


def standardise_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise each sale's address, fixing abbreviations, typos and missing fields."""
    return mending.standardise_sale_addresses(recorded_sales(spark, folder))


def monthly_file_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each monthly file's codes, counties and prices against earlier files."""
    return drift.compute_file_drift(monthly_sales(spark, folder))
