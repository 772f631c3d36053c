"""Predefined load pipelines over a folder of input tables.

Each pipeline builds a store at `output` (by default a new path in the shared checkpoint folder)
and returns a report read from that store.
"""

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.keys import extract_outcode
from deedbook.operators.cleaning import Region
from deedbook.operators.numbering import with_last_number
from deedbook.operators.parsing import parse_region
from deedbook.plans.inputs import DEFAULT_COUNTY, DEFAULT_DISTRICT
from deedbook.plans.loading import jobs, migration, readmission, reports, second_store
from deedbook.plans.loading.changes import plan_changes
from deedbook.plans.loading.rules import LoadRules, LookupScope, NumberingStart
from deedbook.schema import ADDRESS_FIELDS, COUNTERS_SCHEMA, TRANSACTION_FIELDS
from deedbook.sources.batches import TableSet
from deedbook.sources.store import PropertyStore, open_overlay_store
from deedbook.sources.tables import read_table, table_path


def _get_staging_tables(store: PropertyStore) -> TableSet:
    return TableSet(store.spark, f"{store.folder.path}/staging")


def historical_load_county(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    county: str = DEFAULT_COUNTY,
) -> DataFrame:
    """Load one county into a new store. Sales without a postcode get IDs starting at `-0001`."""
    store = PropertyStore.at(spark, output, "store")
    rules = LoadRules(Region(county=county), min_outcode_length=0)
    jobs.load_history(
        store, "history", read_table(spark, folder, "history_lines"), rules
    )
    return reports.report_loaded_sales(store, "history")


def historical_load_district(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    district: str = DEFAULT_DISTRICT,
) -> DataFrame:
    """Load one district, continuing IDs from saved counters, and return the properties written."""
    store = PropertyStore.at(spark, output, "store")
    if not store.has("counters"):
        batch = store.begin("saved-counters")
        batch.adopt("counters", table_path(folder, "id_counters"), COUNTERS_SCHEMA)
        batch.commit()
    rules = LoadRules(Region(district=district), number_after=NumberingStart.COUNTER)
    jobs.load_history(
        store, "history", read_table(spark, folder, "history_lines"), rules
    )
    loaded_properties = with_last_number(
        reports.report_property_totals(store).withColumn(
            "outcode", extract_outcode("postcode")
        ),
        store.counters(),
        "property_id",
        like=store.read("assignments"),
    )
    return loaded_properties.select(
        "property_id", *ADDRESS_FIELDS, "sale_count", "last_number"
    )


def historical_load_all_regions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a nationwide store from the full extract."""
    store = PropertyStore.at(spark, output, "store")
    jobs.load_history(store, "history", read_table(spark, folder, "history_lines"))
    return reports.report_loaded_sales(store, "history")


def monthly_update_staged(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    district: str = DEFAULT_DISTRICT,
) -> DataFrame:
    """Stage and load a district's new sales, looking up stored properties by postcode."""
    store = open_overlay_store(spark, folder, output)
    rules = LoadRules(
        Region(district=district),
        LookupScope.POSTCODE,
        NumberingStart.COUNTER,
        min_outcode_length=0,
    )
    staging = _get_staging_tables(store)
    jobs.stage_batch(
        staging, "monthly", read_table(spark, folder, "monthly_lines"), rules
    )
    jobs.apply_staged(store, "monthly", staging, rules)
    return reports.report_appended_sales(store, "monthly")


def monthly_update_two_jobs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    district: str = DEFAULT_DISTRICT,
) -> DataFrame:
    """Update a district in two jobs that share only staged files.

    New properties must have a postcode.
    """
    store = open_overlay_store(spark, folder, output)
    rules = LoadRules(
        Region(district=district), LookupScope.POSTCODE, NumberingStart.COUNTER
    )
    lines = read_table(spark, folder, "monthly_lines")
    jobs.stage_batch(_get_staging_tables(store), "monthly", lines, rules)
    jobs.apply_staged(store, "monthly", _get_staging_tables(store), rules)
    return reports.report_updated_keys(store, "monthly")


def monthly_update_by_key(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all new sales, matching by key so a property keeps its ID if its full postcode changes."""
    store = open_overlay_store(spark, folder, output)
    jobs.update_store(store, "monthly", read_table(spark, folder, "monthly_lines"))
    return reports.report_appended_sales(store, "monthly")


def resume_from_staging(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resume an update that was interrupted after staging, using its staged JSON lines."""
    store = open_overlay_store(spark, folder, output)
    lines = read_table(spark, folder, "staged_lines")
    jobs.resume_staged_lines(
        store, "resumed", lines, LoadRules(lookup=LookupScope.POSTCODE)
    )
    return reports.report_appended_sales(store, "resumed")


def load_then_monthly_updates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the full extract, then each monthly file as its own batch, and return the properties."""
    store = PropertyStore.at(spark, output, "store")
    # Every ID in this store is generated from its own counters, so they are authoritative.
    rules = LoadRules(number_after=NumberingStart.COUNTER)
    jobs.load_history(
        store, "history", read_table(spark, folder, "history_lines"), rules
    )
    jobs.apply_monthly_updates(store, read_table(spark, folder, "monthly_lines"), rules)
    summary_columns = ("file_month AS first_file_month", "sale_count", "total_price")
    return reports.report_property_totals(store).selectExpr(
        "property_id", *ADDRESS_FIELDS, *summary_columns
    )


def restart_stopped_update(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Test failure recovery on a copy of the store: interrupt an update, retry it, then replay it.

    The report shows the growth per outcode, which must match that of a single uninterrupted run.
    """
    store = PropertyStore.at(spark, output, "store").start_from(
        read_table(spark, folder, "stored_properties"),
        read_table(spark, folder, "stored_transactions"),
        read_table(spark, folder, "id_counters"),
    )
    if store.is_finished("monthly"):
        raise ValueError("the drill needs an output folder that it has not used before")
    baseline_doc_id = store.last_doc_id()
    lines = read_table(spark, folder, "monthly_lines")
    rules = LoadRules()

    partial_batch = store.begin("monthly")
    sales, _ = jobs.ingest_parsed_lines(parse_region(lines, rules.region), rules)
    partial_batch.append(
        "properties", plan_changes(store, partial_batch, sales, rules).properties
    )
    partial_batch.flush()

    jobs.update_store(store, store.unfinished_batch(), lines, rules)
    jobs.update_store(store, "monthly", lines, rules)
    return reports.report_growth_since(store, baseline_doc_id)


def backfill_missing_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill missing sales from the full extract, preserving all existing IDs."""
    store = open_overlay_store(spark, folder, output)
    jobs.backfill(store, "backfill", read_table(spark, folder, "history_lines"))
    return reports.report_appended_sales(store, "backfill").select(
        *TRANSACTION_FIELDS, "seq", "property_key", "property_id", "is_new"
    )


def import_document_dump(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Initialise a store from another store's JSON dump and report its ID counter usage."""
    store = PropertyStore.at(spark, output, "store")
    migration.import_documents(store, read_table(spark, folder, "mixed_lines"))
    return reports.report_counter_usage(store)


def merge_second_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the store dump in `mixed_lines` and return the outcome for each of its transactions."""
    store = open_overlay_store(spark, folder, output)
    second_store.merge_store(
        store, "second-store", read_table(spark, folder, "mixed_lines")
    )
    return store.read("merged_transactions", "second-store")


def readmit_quarantined_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the full extract, then readmit sales with no postcode that match a stored address."""
    store = PropertyStore.at(spark, output, "store")
    jobs.load_history(store, "history", read_table(spark, folder, "history_lines"))
    readmission.readmit_sales(store, "readmitted")
    return store.read("transactions", "readmitted").select(
        "seq", "property_key", "property_id", *TRANSACTION_FIELDS
    )
