"""Property valuations based on other sales. The input is read several times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, unix_date

from deedbook.functions.keys import has_usable_outcode
from deedbook.functions.prices import to_decimal
from deedbook.operators.current import filter_sales_with_property_id
from deedbook.operators.grouping import last_row_per_group, median_by
from deedbook.operators.skew import salted_join


def _compute_trailing_totals(
    sales: DataFrame, keys: Sequence[str], lookback_days: int, prefix: str
) -> DataFrame:
    """Compute the count and value of sales 1 to `lookback_days` days earlier, per key and date.

    The window runs over daily totals, so the date range bounds its size even for skewed keys.
    Subtracting two running sums avoids re-aggregating a sliding frame for every day.
    """
    daily_window = Window.partitionBy(*keys).orderBy("day")
    preceding_window = daily_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = daily_window.rangeBetween(
        Window.unboundedPreceding, -lookback_days - 1
    )
    trailing_sums = [
        (
            F.sum(name).over(preceding_window)
            - coalesce(F.sum(name).over(expired_window), lit(0))
        ).alias(f"{prefix}_{name}")
        for name in ("count", "value")
    ]
    return (
        sales.groupBy(*keys, "sale_date")
        .agg(count("*").alias("count"), F.sum(to_decimal()).alias("value"))
        .withColumn("day", unix_date("sale_date"))
        .select(*keys, "sale_date", *trailing_sums)
        .filter(f"{prefix}_count > 0")
    )


def value_by_comparables(sales: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Value each sale at the trailing mean price of other properties of its type and outcode.

    Subtracting the property's own totals from the outcode's avoids a pairwise self-join.
    """
    sales = sales.filter(has_usable_outcode())
    enriched = sales
    for keys, prefix in (
        (["property_id", "ptype"], "own"),
        (["outcode", "ptype"], "all"),
    ):
        trailing_totals = _compute_trailing_totals(sales, keys, lookback_days, prefix)
        enriched = salted_join(
            enriched,
            trailing_totals,
            [*keys, "sale_date"],
            "left",
            spread_by="tran_uid",
            like=sales,
        )
    return (
        enriched.withColumn(
            "comparable_count", expr("nvl(all_count, 0) - nvl(own_count, 0)")
        )
        .withColumn("value", expr("double(all_value - nvl(own_value, 0))"))
        .selectExpr(
            "tran_uid",
            "outcode",
            "ptype",
            "sale_date",
            "price",
            "comparable_count",
            "try_divide(value, comparable_count) AS estimated_price",
        )
        .withColumn("price_to_estimate", col("price") / col("estimated_price"))
    )


def value_by_county_index(sales: DataFrame) -> DataFrame:
    """Scale each property's latest price by county median growth, up to the county's latest year."""
    county_year_keys = ["county", "sale_year"]
    latest_median = F.max(struct("sale_year", "median")).over(
        Window.partitionBy("county")
    )
    medians = median_by(sales, county_year_keys, "price", "median").withColumn(
        "latest", latest_median
    )
    latest_sales = last_row_per_group(
        filter_sales_with_property_id(sales), ["property_id"], "sale_date", "doc_id"
    )
    return salted_join(
        latest_sales, medians, county_year_keys, spread_by="doc_id", like=sales
    ).selectExpr(
        "property_id",
        "county",
        "sale_date AS last_date",
        "price AS last_price",
        "latest.sale_year AS value_year",
        "price * (latest.median / median) AS estimated_value",
    )
