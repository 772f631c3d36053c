"""Predefined property identity queries over a folder of input tables.

Queries that write tables do so at `output`, which defaults to a new path in the shared checkpoint
folder.
"""

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators.matching import build_postcode_manifest
from deedbook.operators.numbering import advance_counters
from deedbook.plans.identity import history, keys, lookups
from deedbook.plans.inputs import keyed_properties, monthly_sales, recorded_sales
from deedbook.sources.batches import TableSet
from deedbook.sources.tables import read_table


def clean_and_key_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return all parsed sales, cleaned and with outcode and property key columns."""
    return recorded_sales(spark, folder)


def assign_property_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Assign property IDs continuing from the saved counters, and write the updated counters."""
    counters = read_table(spark, folder, "id_counters")
    batch = TableSet.at(spark, output, "ids").begin("numbering")
    assignments = keys.assign_ids_by_first_sale(recorded_sales(spark, folder), counters)
    batch.replace("property_ids", assignments)
    property_ids = batch.written("property_ids")
    batch.replace("counters", advance_counters(counters, property_ids))
    batch.commit()
    return property_ids


def latest_property_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each property's location from its latest sale.

    Properties are flagged if file order would select a different location.
    """
    return keys.get_latest_locations(recorded_sales(spark, folder))


def key_design_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each candidate property key over-splits and over-merges the sales."""
    return keys.compare_key_designs(recorded_sales(spark, folder))


def property_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Map each key to a cluster of keys that probably refer to the same property."""
    return keys.cluster_property_keys(recorded_sales(spark, folder))


def candidate_properties(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a postcode manifest per monthly file and return the matching stored properties."""
    tables = TableSet.at(spark, output, "manifests")
    batch = tables.begin("manifests")
    manifests = build_postcode_manifest(monthly_sales(spark, folder), "file_month")
    batch.replace("postcodes", manifests, ["file_month"])
    batch.commit()
    return lookups.find_candidates_per_file(
        keyed_properties(spark, folder), tables.read("postcodes")
    )


def property_key_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the lookup table that maps each stored key to the property ID used for new sales."""
    tables = TableSet.at(spark, output, "index")
    tables.save("index", key_index=lookups.key_index(keyed_properties(spark, folder)))
    return tables.read("key_index")


def cogroup_sales_ids(
    spark: SparkSession, folder: str, page_size: int | None = None
) -> DataFrame:
    """Cogroup monthly sales and stored property IDs by property key."""
    return lookups.cogroup(
        monthly_sales(spark, folder), keyed_properties(spark, folder), page_size
    )


def lookup_mode_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly sales whose postcode lookup and key lookup give different results."""
    return lookups.find_lookup_mismatches(
        monthly_sales(spark, folder), keyed_properties(spark, folder)
    )


def postcode_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return old-to-new postcode transitions with their counts and dates."""
    return history.find_postcode_transitions(recorded_sales(spark, folder))


def postcode_successor_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each superseded postcode to the current one."""
    return history.resolve_postcode_successors(postcode_changes(spark, folder))


def property_address_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write every version of each property's location with its effective date range."""
    tables = TableSet.at(spark, output, "history")
    tables.save(
        "history",
        address_history=history.build_address_versions(recorded_sales(spark, folder)),
    )
    return tables.read("address_history")


def divided_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Return buildings sold both whole and as flats, and which type of sale came first."""
    return history.find_building_and_flat_sales(recorded_sales(spark, folder))
