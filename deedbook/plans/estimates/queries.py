"""Predefined approximate queries over a folder of input tables.

Queries that write tables use `output`, which defaults to a new path in the shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.addresses import ascii_upper
from deedbook.operators.matching import count_sales_per_key
from deedbook.operators.similarity import find_similar_trigram_pairs
from deedbook.plans.estimates import key_screen, sampling, sketches
from deedbook.plans.inputs import keyed_properties, monthly_sales, recorded_sales
from deedbook.sources.batches import TableSet


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price percentiles per year, for each county and for the whole country."""
    return sketches.compute_price_quantiles(recorded_sales(spark, folder))


def approx_distinct_properties(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct properties sold, using persisted, mergeable sketches."""
    tables = TableSet.at(spark, output, "sketches")
    tables.save(
        "sketch",
        sketches=sketches.build_property_sketches(recorded_sales(spark, folder)),
    )
    return sketches.combine_property_sketches(tables.read("sketches"))


def approx_frequent_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the keys, postcodes and streets that account for more than 0.1% of all sales."""
    fields = ("property_key", "postcode", "street")
    return sketches.find_frequent_values(recorded_sales(spark, folder), fields)


def approx_known_key_screen(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Identify incoming keys that are definitely new, using a Bloom filter of the stored keys."""
    tables = TableSet.at(spark, output, "key-filter")
    key_screen.save_bloom_filter(tables, keyed_properties(spark, folder))
    return key_screen.probe_bloom_filter(
        tables, count_sales_per_key(monthly_sales(spark, folder))
    )


def approx_similar_streets(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate street names within a district, as candidates for standardisation."""
    distinct_streets = (
        recorded_sales(spark, folder).select("district", "street").distinct()
    )
    streets = distinct_streets.withColumn("street", ascii_upper("street"))
    return find_similar_trigram_pairs(streets, ["district"], "street", 0.75).selectExpr(
        "district", "text AS left_street", "other_text AS right_street", "similarity"
    )


def stratified_property_sample(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a test extract containing 10% of each outcode's properties, with all their sales."""
    tables = TableSet.at(spark, output, "sample")
    tables.save(
        "sample", sales=sampling.sample_properties(recorded_sales(spark, folder))
    )
    return tables.read("sales").select(
        "seq", "property_key", "outcode", "tran_uid", "price"
    )
