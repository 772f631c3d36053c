"""Pre-load check for distribution drift between a monthly file and earlier files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from deedbook.schema import VALID_CODES

# SQL expression for each monitored field, compared as strings. Prices are binned by powers of two.
_MONITORED_FIELDS = {
    **{name: name for name in (*VALID_CODES, "county")},
    "price_band": "string(IF(price < 1, 0, shiftleft(1L, length(bin(price)) - 1)))",
}


def compute_file_drift(sales: DataFrame) -> DataFrame:
    """Measure each field's distribution drift from earlier files, for every file after the first.

    `distance` is the total variation distance: the share of the file's sales that would need a
    different value for the two distributions to match. A file with shifted columns, prices in
    pence or missing counties scores close to 1. `unseen_sales` counts the sales whose value
    appears in no earlier file.
    """
    stack_args = ", ".join(
        f"'{name}', {expression}" for name, expression in _MONITORED_FIELDS.items()
    )
    file_field_keys = ["file_month", "field_name"]

    def sum_over_earlier_files(column: str, *partition_keys: str) -> Column:
        file_window = Window.partitionBy(*partition_keys).orderBy("file_month")
        return F.sum(column).over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    value_counts = (
        sales.selectExpr(
            "file_month",
            f"stack({len(_MONITORED_FIELDS)}, {stack_args}) AS (field_name, value)",
        )
        .groupBy(*file_field_keys, "value")
        .count()
    )
    file_totals = (
        value_counts.groupBy(*file_field_keys)
        .agg(F.sum("count").alias("sale_count"))
        .withColumn("earlier_count", sum_over_earlier_files("sale_count", "field_name"))
        .filter("earlier_count IS NOT NULL")
    )
    excess_share_sql = (
        "greatest(count / sale_count - coalesce(before, 0) / earlier_count, 0D)"
    )
    return (
        value_counts.withColumn(
            "before", sum_over_earlier_files("count", "field_name", "value")
        )
        # Safe to broadcast: the totals have only a few rows per monthly file.
        .join(broadcast(file_totals), file_field_keys)
        .groupBy(*file_totals.columns)
        .agg(
            expr(f"sum({excess_share_sql}) AS distance"),
            expr("sum(IF(before IS NULL, count, 0)) AS unseen_sales"),
        )
    )
