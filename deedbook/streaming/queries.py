"""End-to-end streaming queries that replay the `monthly_lines` table of an input folder.

Files are delivered in order, `files_per_run` at a time, and the stream restarts from its
checkpoint after each delivery. All data is written under `output`, which defaults to a new path
in the shared checkpoint folder. Each query returns its output table after the last file.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators.skew import salted_join
from deedbook.schema import TRANSACTION_FIELDS
from deedbook.sources.batches import TableSet
from deedbook.sources.store import open_overlay_store
from deedbook.sources.tables import read_table
from deedbook.streaming import records, totals
from deedbook.streaming.feed import FileFeed
from deedbook.streaming.store import (
    enrich_with_previous_price,
    keep_store_updated,
    snapshot_store,
)

MONTHS_PER_QUARTER = 3


def _replay_feed(
    folder: str,
    tables: TableSet,
    job: Callable[[DataFrame, TableSet], None],
    files_per_run: int,
) -> None:
    feed = FileFeed(tables.spark, f"{tables.folder.path}/feed")
    lines = read_table(tables.spark, folder, "monthly_lines")
    feed.replay(lines, lambda stream: job(stream, tables), files_per_run)


def stream_monthly_update(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_run: int = MONTHS_PER_QUARTER,
) -> DataFrame:
    """Update the store and return each added sale with the file month that created its property."""
    store = open_overlay_store(spark, folder, output)
    _replay_feed(folder, store, keep_store_updated, files_per_run)
    new_keys = store.read("assignments").filter("is_new")
    created_months = new_keys.selectExpr("property_key", "file_month AS created_month")
    added_sales = store.transactions().filter("file_month IS NOT NULL")
    return salted_join(
        added_sales, created_months, ["property_key"], "left", spread_by="seq"
    ).select(
        "seq",
        "file_month",
        "property_key",
        "property_id",
        *TRANSACTION_FIELDS,
        "created_month",
    )


def stream_previous_price(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_run: int = MONTHS_PER_QUARTER,
) -> DataFrame:
    """Return each incoming sale enriched with its property's previous sale price from the store."""
    tables = TableSet.at(spark, output, "enriched")
    snapshot_store(
        tables,
        read_table(spark, folder, "stored_properties"),
        read_table(spark, folder, "stored_transactions"),
    )
    _replay_feed(folder, tables, enrich_with_previous_price, files_per_run)
    return tables.read("sales")


def stream_distinct_sales(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_run: int = MONTHS_PER_QUARTER,
) -> DataFrame:
    """Return the sale records, deduplicated across the whole feed."""
    tables = TableSet.at(spark, output, "distinct")
    _replay_feed(folder, tables, records.pass_on_new_records, files_per_run)
    return tables.read("sales")


def stream_latest_sale_per_property(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_run: int = MONTHS_PER_QUARTER,
) -> DataFrame:
    """Return the latest sale in the feed for each property."""
    tables = TableSet.at(spark, output, "latest")
    _replay_feed(folder, tables, records.track_latest_sales, files_per_run)
    return records.latest_sales(tables)


def stream_correction_pairs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_run: int = MONTHS_PER_QUARTER,
) -> DataFrame:
    """Return changes and deletions joined to the recent additions they amend."""
    tables = TableSet.at(spark, output, "corrections")
    _replay_feed(folder, tables, records.pair_corrections, files_per_run)
    return tables.read("pairs")


def stream_district_month_totals(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_run: int = MONTHS_PER_QUARTER,
) -> DataFrame:
    """Return totals per district and month, with all corrections and deletions applied."""
    tables = TableSet.at(spark, output, "totals")
    _replay_feed(folder, tables, totals.track_district_totals, files_per_run)
    return tables.read("totals")


def stream_closed_month_totals(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_run: int = MONTHS_PER_QUARTER,
) -> DataFrame:
    """Return final county totals for months past the three-month grace period for late sales."""
    tables = TableSet.at(spark, output, "closed")
    _replay_feed(folder, tables, totals.publish_closed_months, files_per_run)
    return tables.read("closed_totals")
