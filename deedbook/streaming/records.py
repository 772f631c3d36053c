"""Stateful streaming jobs keyed by record, property or transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, max_by, struct

from deedbook.functions.dates import to_month_index
from deedbook.operators.cleaning import filter_valid_dates
from deedbook.operators.grouping import last_row_per_group
from deedbook.operators.parsing import parse_keyed_sales
from deedbook.operators.skew import two_sided_salted_join
from deedbook.schema import SALE_FIELDS
from deedbook.sources.batches import TableSet
from deedbook.streaming.feed import for_each_batch

# Commit metadata keys: rows in `latest_sales` after the last compaction, and rows appended since.
_SETTLED_ROWS = "settled_rows"
_APPENDED_ROWS = "appended_rows"


def pass_on_new_records(lines: DataFrame, tables: TableSet) -> None:
    """Append deduplicated, cleaned records to `sales`, no matter how late a duplicate arrives.

    Uses an aggregation instead of `dropDuplicates`, which would shuffle every copy of a heavily
    duplicated record to one task. A record is new if all its occurrences share one micro-batch
    timestamp.
    """
    new_records = (
        parse_keyed_sales(lines)
        .withColumn("seen_at", current_timestamp())
        .groupBy(*SALE_FIELDS)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def append_batch(batch_name: str, batch_df: DataFrame) -> None:
        batch = tables.begin(batch_name)
        batch.append("sales", batch_df)
        batch.commit()

    for_each_batch(
        new_records, tables, "distinct", append_batch, "update", reads_once=True
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return last_row_per_group(versions, ["property_key"], "line_count")


def latest_sales(tables: TableSet) -> DataFrame:
    """Read the table maintained by `track_latest_sales`, deduplicated to one row per key."""
    versions = tables.read("latest_sales")
    return (
        _get_latest_versions(versions)
        if tables.last_commit().notes[_APPENDED_ROWS]
        else versions
    )


def track_latest_sales(lines: DataFrame, tables: TableSet) -> None:
    """Upsert the latest sale per key. A late-arriving older sale only updates the aggregates.

    Changed keys are appended, and `latest_sales` picks the latest version of each (merge-on-read).
    The table is compacted only once it has doubled, so the amortised cost scales with input size.
    """
    sale = struct("tran_uid", "sale_date", "price", "postcode", "record_stat")
    latest_df = (
        filter_valid_dates(parse_keyed_sales(lines))
        .groupBy("property_key")
        .agg(
            max_by(sale, struct("sale_date", "seq")).alias("sale"),
            F.min("sale_date").alias("first_sale_date"),
            count("*").alias("line_count"),
        )
        .select("property_key", "sale.*", "first_sale_date", "line_count")
    )

    def upsert_batch(batch_name: str, updates: DataFrame) -> None:
        batch = tables.begin(batch_name)
        appended_count = batch.notes.get(_APPENDED_ROWS, 0) + updates.count()
        if appended_count <= batch.notes.get(_SETTLED_ROWS, -1):
            batch.append("latest_sales", updates)
        else:
            if tables.has("latest_sales"):
                updates = _get_latest_versions(
                    updates.unionByName(tables.read("latest_sales"))
                )
            batch.replace("latest_sales", updates)
            batch.notes[_SETTLED_ROWS], appended_count = (
                batch.written("latest_sales").count(),
                0,
            )
        batch.notes[_APPENDED_ROWS] = appended_count
        batch.commit()

    for_each_batch(latest_df, tables, "latest", upsert_batch, "update")


def match_additions_to_corrections(
    additions: DataFrame, corrections: DataFrame, months: int
) -> DataFrame:
    """Join additions to their transaction's changes and deletions from 0 to `months` months later."""
    record = struct("seq", "month", "price", "record_stat")
    added_df = additions.filter("record_stat = 'A'").select(
        "tran_uid", record.alias("added")
    )
    corrected_df = corrections.filter("record_stat <> 'A'").select(
        "tran_uid", record.alias("corrected")
    )
    return (
        two_sided_salted_join(
            added_df, corrected_df, ["tran_uid"], left_by="added", right_by="corrected"
        )
        .selectExpr(
            "added.seq AS added_seq",
            "corrected.seq AS correction_seq",
            "tran_uid",
            "corrected.record_stat",
            "corrected.month - added.month AS months_between",
            "added.price AS added_price",
            "corrected.price AS corrected_price",
        )
        .filter(col("months_between").between(0, months))
    )


def pair_corrections(lines: DataFrame, tables: TableSet, months: int = 3) -> None:
    """Append to `pairs` each change or deletion joined to additions up to `months` files earlier.

    Records are stored in a table partitioned by month, and a micro-batch reads only the partitions
    in its join window. There is no watermark, so files may arrive in any order and none is dropped
    as late.
    """

    def join_batch(batch_name: str, batch_df: DataFrame) -> None:
        batch_months = [
            month for (month,) in batch_df.select("month").distinct().collect()
        ]
        window_months = {
            month + offset
            for month in batch_months
            for offset in range(-months, months + 1)
        }
        pairs = match_additions_to_corrections(batch_df, batch_df, months)
        if tables.has("records"):
            stored_df = tables.read("records").filter(
                col("month").isin(list(window_months))
            )
            for join_sides in ((stored_df, batch_df), (batch_df, stored_df)):
                pairs = pairs.union(match_additions_to_corrections(*join_sides, months))
        batch = tables.begin(batch_name)
        batch.append("pairs", pairs)
        batch.append("records", batch_df, ["month"])
        batch.commit()

    records = (
        parse_keyed_sales(lines)
        .filter("tran_uid <> '' AND record_stat IN ('A', 'C', 'D')")
        .withColumn("month", to_month_index("file_month"))
        .select("seq", "tran_uid", "price", "record_stat", "month")
    )
    for_each_batch(records, tables, "pairs", join_batch)
