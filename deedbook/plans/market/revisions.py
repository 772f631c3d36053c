"""Revisions to earlier statistics caused by late-arriving, updated and deleted sales.

Releases are not rebuilt in full. Each file is reduced to count deltas per district, month and
price, and statistics are computed only for the months and releases that those deltas affect.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    struct,
    when,
)

from deedbook.functions.dates import truncate_to_month, sale_date
from deedbook.functions.prices import to_bigint, to_decimal
from deedbook.operators.grouping import last_row_per_group, weighted_median
from deedbook.operators.ordering import group_and_sort
from deedbook.operators.skew import prefilter_by_keys, salted_join
from deedbook.sources.scratch import materialise

_GROUP_KEYS = ["district", "sale_month"]
_RELEASE_KEYS = [*_GROUP_KEYS, "file_month"]
# Sentinel file month that sorts the stored sales before all monthly files.
_BASELINE_MONTH = date(1900, 1, 1)
_PREVIOUS_COLUMN_NAMES = {
    "sale_count": "previous_count",
    "total_price": "previous_total",
    "median_price": "previous_median",
}


def _compute_count_deltas(baseline: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Compute the net change in sale count (`copies`) per file, district, sale month and price."""
    sale_month = when(
        expr("record_stat <> 'D' AND price >= 1"), truncate_to_month(sale_date())
    )
    versions = last_row_per_group(monthly_sales, ["tran_uid", "file_month"], "seq")
    updates = materialise(
        versions.withColumn("sale_month", sale_month).select(*baseline.columns)
    )
    # A transaction has at most one version per file.
    version_window = Window.partitionBy("tran_uid").orderBy("file_month")
    return (
        updates.union(prefilter_by_keys(baseline, updates, "tran_uid", updates.count()))
        .withColumn("new", struct(*_GROUP_KEYS, "price"))
        .withColumn("old", lag("new").over(version_window))
        .filter(col("file_month") > _BASELINE_MONTH)
        .selectExpr("file_month", "stack(2, new, 1L, old, -1L) AS (sale, copies)")
        .filter("sale.sale_month IS NOT NULL")
        .groupBy("sale.district", "sale.sale_month", "file_month", "sale.price")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies <> 0")
    )


def compute_price_revisions(
    live_sales: DataFrame, monthly_sales: DataFrame
) -> DataFrame:
    """Return the old and new count, total and median for each district and month a file revises."""
    columns = [*_RELEASE_KEYS, "price"]
    baseline = live_sales.withColumn("file_month", lit(_BASELINE_MONTH))
    baseline = materialise(baseline.select("tran_uid", *columns))
    deltas = materialise(_compute_count_deltas(baseline, monthly_sales))
    months_with_baseline = explode(array("file_month", lit(_BASELINE_MONTH))).alias(
        "file_month"
    )
    releases = materialise(deltas.select(*_GROUP_KEYS, months_with_baseline).distinct())

    changelog = deltas.unionByName(
        baseline.groupBy(*columns).agg(count("*").alias("copies"))
    )
    changelog = changelog.withColumnRenamed("file_month", "since")
    price_counts = materialise(
        salted_join(changelog, releases, _GROUP_KEYS, spread_by="price", like=baseline)
        .filter("since <= file_month")
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    release_stats = weighted_median(
        group_and_sort(price_counts, _RELEASE_KEYS, ["price"]),
        "median_price",
        F.sum("copies").alias("sale_count"),
        to_bigint(F.sum(to_decimal() * col("copies"))).alias("total_price"),
    )
    release_window = Window.partitionBy(*_GROUP_KEYS).orderBy("file_month")
    return (
        releases.join(release_stats, _RELEASE_KEYS, "left")
        .fillna(0, ["sale_count", "total_price"])
        .withColumns(
            {
                previous: lag(current).over(release_window)
                for current, previous in _PREVIOUS_COLUMN_NAMES.items()
            }
        )
        .filter(col("file_month") > _BASELINE_MONTH)
        .filter(
            " OR ".join(
                f"{current} IS DISTINCT FROM {previous}"
                for current, previous in _PREVIOUS_COLUMN_NAMES.items()
            )
        )
        .select(
            "file_month",
            *_GROUP_KEYS,
            *_PREVIOUS_COLUMN_NAMES,
            *_PREVIOUS_COLUMN_NAMES.values(),
        )
    )
