"""Standalone queries for each load step, run over a folder of input tables.

They use the same operators as the load jobs and are useful for tracing a sale or testing a new
file. Queries that write use `output`, which defaults to a new path in the shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from deedbook import schema
from deedbook.functions.keys import has_usable_outcode
from deedbook.operators import matching
from deedbook.operators.cleaning import Region
from deedbook.operators.grouping import with_page_number, collect_ordered_list
from deedbook.operators.numbering import advance_counters, with_last_number
from deedbook.operators.parsing import filter_accepted, parse_region
from deedbook.operators.skew import salted_join
from deedbook.plans.identity.keys import assign_ids_by_first_sale
from deedbook.plans.inputs import (
    DEFAULT_COUNTY,
    DEFAULT_DISTRICT,
    keyed_properties,
    monthly_sales,
    recorded_sales,
)
from deedbook.plans.loading import jobs
from deedbook.plans.loading.external import DocumentCollections, forward_batch
from deedbook.schema import (
    ADDRESS_FIELDS,
    LOCATION_FIELDS,
    SALE_FIELDS,
    TRANSACTION_FIELDS,
)
from deedbook.sources.batches import TableSet
from deedbook.sources.documents import parse_envelopes
from deedbook.sources.scratch import materialise, new_unique_path
from deedbook.sources.store import PropertyStore, open_overlay_store
from deedbook.sources.tables import ExternalTable, empty_table, read_table, table_path


def _stage_monthly_sales(
    spark: SparkSession, folder: str, output: str | None
) -> TableSet:
    staging = TableSet.at(spark, output, "staging")
    jobs.stage_batch(staging, "monthly", read_table(spark, folder, "monthly_lines"))
    return staging


def _build_loaded_store(
    spark: SparkSession, folder: str, output: str | None
) -> PropertyStore:
    store = PropertyStore.at(spark, output, "store")
    jobs.load_history(store, "history", read_table(spark, folder, "history_lines"))
    return store


def _build_updated_store(
    spark: SparkSession, folder: str, output: str | None
) -> PropertyStore:
    store = open_overlay_store(spark, folder, output)
    jobs.update_store(store, "monthly", read_table(spark, folder, "monthly_lines"))
    return store


def _join_sales_to_stored_ids(spark: SparkSession, folder: str, how: str) -> DataFrame:
    columns = ("property_key", "seq", *TRANSACTION_FIELDS)
    sales = materialise(monthly_sales(spark, folder).select(*columns))
    stored_properties = matching.select_preferred_properties(
        keyed_properties(spark, folder)
    )
    id_lookup = stored_properties.select("property_key", "property_id")
    return salted_join(sales, id_lookup, ["property_key"], how, spread_by="seq")


def filter_district(
    spark: SparkSession, folder: str, district: str = DEFAULT_DISTRICT
) -> DataFrame:
    """Return the cleaned, keyed sales for one district of the complete extract."""
    lines = read_table(spark, folder, "history_lines")
    return filter_accepted(parse_region(lines, Region(district=district)))


def filter_county(
    spark: SparkSession, folder: str, county: str = DEFAULT_COUNTY
) -> DataFrame:
    """Return the cleaned, keyed sales for one county of the complete extract."""
    return filter_accepted(
        parse_region(read_table(spark, folder, "history_lines"), Region(county=county))
    )


def drop_short_outcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed sales whose outcode is long enough for a property ID."""
    return recorded_sales(spark, folder).filter(has_usable_outcode())


def sales_by_property(
    spark: SparkSession, folder: str, page_size: int = 1000
) -> DataFrame:
    """Collect each key's sales into lists in source order, paginated by `page_size`."""
    sales = recorded_sales(spark, folder).select(
        "property_key", "seq", struct(*TRANSACTION_FIELDS).alias("sale")
    )
    paged = with_page_number(sales, ["property_key"], ["seq"], page_size)
    return paged.groupBy("property_key", "page").agg(
        collect_ordered_list("sale", "seq").alias("sales")
    )


def last_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each key's sale count and the location fields from its last record."""
    key_summary = matching.aggregate_by_property_key(recorded_sales(spark, folder))
    return key_summary.select(
        "property_key", "first_seq", "sale_count", *LOCATION_FIELDS
    )


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the property IDs that the parsed sales would be assigned in a new store."""
    return assign_ids_by_first_sale(
        recorded_sales(spark, folder), empty_table(spark, schema.COUNTERS_SCHEMA)
    )


def outcode_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counter values that would result from assigning IDs to the parsed sales."""
    counters = read_table(spark, folder, "id_counters")
    return advance_counters(
        counters, assign_ids_by_first_sale(recorded_sales(spark, folder), counters)
    )


def property_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the complete extract and return the resulting property table."""
    return (
        _build_loaded_store(spark, folder, output)
        .properties()
        .select("property_id", *ADDRESS_FIELDS)
    )


def transaction_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the complete extract and return the resulting transaction table."""
    return (
        _build_loaded_store(spark, folder, output)
        .transactions()
        .select("property_id", *TRANSACTION_FIELDS)
    )


def load_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export a load to two JSON collections and count the documents per property ID in each."""
    root = new_unique_path(spark, "collections")
    targets = {
        name: ExternalTable("json", {"path": f"{root}/{name}"})
        for name in ("properties", "sales")
    }
    forward_batch(
        _build_loaded_store(spark, folder, output),
        "history",
        DocumentCollections(*targets.values()),
    )
    property_counts, sale_counts = (
        target.scan(spark, "PropertyID STRING")
        .groupBy(col("PropertyID").alias("property_id"))
        .agg(count("*").alias(name))
        for name, target in targets.items()
    )
    return property_counts.join(sale_counts, "property_id", "full")


def stage_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the monthly sales as the JSON envelopes written by an update's staging phase."""
    return _stage_monthly_sales(spark, folder, output).read("sales")


def postcode_manifest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the postcode manifest that an update's staging phase passes to its load phase."""
    return _stage_monthly_sales(spark, folder, output).read("postcodes")


def read_staged_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid envelopes in `staged_lines` into flat sale records."""
    sales = filter_accepted(parse_envelopes(read_table(spark, folder, "staged_lines")))
    return sales.select("seq", *SALE_FIELDS, "outcode", "property_key")


def scan_properties(
    spark: SparkSession, folder: str, district: str = DEFAULT_DISTRICT
) -> DataFrame:
    """Read one district's stored properties, pushing the filter down to the source."""
    source = ExternalTable("parquet", {"path": table_path(folder, "stored_properties")})
    return source.scan(
        spark, schema.PROPERTIES_SCHEMA, Region(district=district).holds_row()
    )


def key_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key of every stored property."""
    return keyed_properties(spark, folder).select(
        "doc_id", "property_key", "property_id"
    )


def batch_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct key in the monthly sales with its stored property ID, if any."""
    matched = matching.match_keys(
        monthly_sales(spark, folder), keyed_properties(spark, folder)
    )
    return matched.select("property_key", "sale_count", "stored.property_id")


def matched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly sales that match a stored property, with that property's ID."""
    return _join_sales_to_stored_ids(spark, folder, "inner")


def unmatched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly sales that match no stored property."""
    return _join_sales_to_stored_ids(spark, folder, "left_anti")


def counter_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved counter after which new IDs start, for each outcode in the monthly sales."""
    outcodes = monthly_sales(spark, folder).select("outcode").distinct()
    counters = read_table(spark, folder, "id_counters")
    return with_last_number(outcodes, counters, "outcode", like=counters)


def append_properties(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the full property table after a monthly update; new rows have `file_month` set."""
    properties = _build_updated_store(spark, folder, output).properties()
    return properties.select("property_id", *ADDRESS_FIELDS, "file_month")


def append_transactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the full transaction table after a monthly update; new rows have `file_month` set."""
    transactions = _build_updated_store(spark, folder, output).transactions()
    return transactions.select("property_id", *TRANSACTION_FIELDS, "file_month")


def save_counters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run a monthly update and read back its saved counters as the next run would."""
    return PropertyStore(
        spark, _build_updated_store(spark, folder, output).folder.path
    ).counters()
