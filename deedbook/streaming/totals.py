"""Streaming jobs that maintain running totals. State is stored in a table committed with the output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct, when

from deedbook.functions.dates import to_month_index, truncate_to_month, sale_date
from deedbook.functions.prices import total
from deedbook.operators.cleaning import clean_sales
from deedbook.operators.grouping import last_row_per_group
from deedbook.operators.parsing import parse_keyed_sales, parse_lines
from deedbook.operators.skew import prefilter_by_keys
from deedbook.schema import SALE_FIELDS
from deedbook.sources.batches import TableSet
from deedbook.streaming.feed import for_each_batch


def _add_to_running_totals(
    df: DataFrame, tables: TableSet, table_name: str, *group_cols: str
) -> DataFrame:
    """Sum `sale_count` and `total_price` per group over `df` and any totals already in the table."""
    if tables.has(table_name):
        df = df.unionByName(tables.read(table_name).select(*df.columns))
    return df.groupBy(*group_cols).agg(
        F.sum("sale_count").alias("sale_count"),
        total("total_price").alias("total_price"),
    )


def track_district_totals(lines: DataFrame, tables: TableSet) -> None:
    """Maintain `totals` per district and month as later files add, correct and delete sales.

    Updates are incremental: a transaction's new version is added, and the version it supersedes,
    looked up in the `versions` log, is retracted.
    """
    is_eligible = expr("record_stat <> 'D' AND price >= 1")
    sale_month = when(is_eligible, truncate_to_month(sale_date())).alias("sale_month")
    version = struct("file_month", "seq", "district", sale_month, "price").alias(
        "version"
    )

    def apply_deltas(batch_name: str, batch_df: DataFrame) -> None:
        version_log = (
            tables.read("versions") if tables.has("versions") else batch_df.limit(0)
        )
        version_log = prefilter_by_keys(
            version_log, batch_df, "tran_uid", batch_df.count()
        )
        old_versions = last_row_per_group(
            version_log, ["tran_uid"], "version"
        ).selectExpr("tran_uid", "version AS old")
        batch = tables.begin(batch_name)
        batch.append(
            "versions",
            last_row_per_group(batch_df, ["tran_uid"], "version")
            .join(old_versions, "tran_uid", "left")
            .filter("old IS NULL OR version > old"),
        )
        deltas = (
            batch.written("versions")
            .selectExpr("stack(2, version, 1L, old, -1L) AS (sale, sale_count)")
            .filter("sale.sale_month IS NOT NULL")
            .selectExpr(
                "sale.district",
                "sale.sale_month",
                "sale_count",
                "sale_count * sale.price AS total_price",
            )
        )
        totals = _add_to_running_totals(
            deltas, tables, "totals", "district", "sale_month"
        )
        mean_price = col("total_price") / col("sale_count")
        batch.replace(
            "totals",
            totals.filter("sale_count > 0").withColumn("mean_price", mean_price),
        )
        batch.commit()

    for_each_batch(
        parse_keyed_sales(lines).select("tran_uid", version),
        tables,
        "totals",
        apply_deltas,
    )


def publish_closed_months(
    lines: DataFrame, tables: TableSet, wait_months: int = 3
) -> None:
    """Append each month's county totals to `closed_totals` once its grace period has ended.

    Until then they accumulate in `open_totals`; sales arriving afterwards go to `late_sales`.
    Months close based on the latest file date. An event-time watermark on sale dates would not
    work, because a single future-dated sale would close every month.
    """
    is_eligible = expr("reason IS NULL AND record_stat = 'A' AND price >= 1")
    sale_month = when(is_eligible, truncate_to_month(sale_date())).alias("sale_month")
    deadline = to_month_index("sale_month") + wait_months

    def publish_batch(batch_name: str, batch_df: DataFrame) -> None:
        batch = tables.begin(batch_name)
        previous_max_month = batch.notes.get("newest_file", 0)
        batch_max_month = (
            batch_df.agg(F.max(to_month_index("file_month"))).first()[0] or 0
        )
        current_month = batch.notes["newest_file"] = max(
            previous_max_month, batch_max_month
        )

        is_late = deadline < greatest(
            to_month_index("file_month"), lit(previous_max_month)
        )
        on_time_df = batch_df.filter(~is_late).selectExpr(
            "sale_month", "county", "1L AS sale_count", "price AS total_price"
        )
        totals = _add_to_running_totals(
            on_time_df, tables, "open_totals", "sale_month", "county"
        )
        batch.append("closed_totals", totals.filter(deadline < current_month))
        batch.replace("open_totals", totals.filter(deadline >= current_month))
        batch.append("late_sales", batch_df.filter(is_late))
        batch.commit()

    parsed_df = clean_sales(parse_lines(lines)).select(
        "seq", "file_month", *SALE_FIELDS, sale_month
    )
    for_each_batch(parsed_df, tables, "closing", publish_batch)
