"""Price statistics. Functions that compute medians scan their input twice, so materialise it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, desc, expr, when

from deedbook.functions.keys import has_usable_outcode
from deedbook.functions.prices import total, to_decimal
from deedbook.operators.cleaning import filter_valid_dates
from deedbook.operators.grouping import median_by, top_n_per_group
from deedbook.operators.ordering import group_and_sort
from deedbook.operators.skew import salted_join
from deedbook.sources.scratch import materialise

_PEER_GROUP_KEYS = ("district", "sale_year", "ptype")


def compute_monthly_trends(sales: DataFrame) -> DataFrame:
    """Compute sales volume and price statistics per district, month and property type."""
    group_keys = ("district", "sale_month", "ptype")
    summary = median_by(
        sales,
        group_keys,
        "price",
        "median_price",
        F.sum("copies").alias("sale_count"),
        total(to_decimal() * col("copies")).alias("total_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return summary.selectExpr(
        *group_keys,
        "sale_count",
        "total_price",
        "total_price / sale_count AS mean_price",
        "median_price",
        "min_price",
        "max_price",
    )


def rank_outcodes_by_growth(sales: DataFrame) -> DataFrame:
    """Return each outcode's annual median price, year-over-year growth and growth rank."""
    medians = median_by(
        sales.filter(has_usable_outcode()),
        ["outcode", "sale_year"],
        "price",
        "median_price",
        F.sum("copies").alias("sale_count"),
    )
    previous_year_window = (
        Window.partitionBy("outcode").orderBy("sale_year").rangeBetween(-1, -1)
    )
    growth_factor = col("median_price") / F.max("median_price").over(
        previous_year_window
    )
    growth = materialise(medians.withColumn("growth_factor", growth_factor))
    non_null_growth = growth.filter("growth_factor IS NOT NULL").selectExpr(
        "*", "-growth_factor AS slowness"
    )
    ranked = (
        group_and_sort(non_null_growth, ["sale_year"], ["slowness"])
        .rank("growth_rank")
        .rows()
    )
    unranked = growth.filter("growth_factor IS NULL")
    return ranked.drop("slowness").unionByName(unranked, allowMissingColumns=True)


def compute_new_build_premiums(sales: DataFrame) -> DataFrame:
    """Compare median prices of new builds and established homes in peer groups that have both."""
    medians = median_by(
        sales.filter("old_new IN ('Y', 'N')"),
        [*_PEER_GROUP_KEYS, "old_new"],
        "price",
        "median",
        F.sum("copies").alias("count"),
    )
    pivot_exprs = [
        expr(f"max({measure}) FILTER (WHERE old_new = '{code}') AS {prefix}_{measure}")
        for measure in ("count", "median")
        for code, prefix in (("Y", "new"), ("N", "established"))
    ]
    return (
        medians.groupBy(*_PEER_GROUP_KEYS)
        .agg(*pivot_exprs)
        .withColumn("premium_factor", col("new_median") / col("established_median"))
        .filter("premium_factor IS NOT NULL")
    )


def get_top_sales_by_price(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` highest-priced sales per district and year."""
    group_keys = ("district", "sale_year")
    order_by = (desc("price"), asc("tran_uid"))
    sale_columns = (
        "tran_uid",
        "property_id",
        "sale_date",
        "price",
        "postcode",
        "paon",
        "saon",
        "street",
    )
    return top_n_per_group(sales, group_keys, order_by, n, "price_rank").select(
        *group_keys, "price_rank", *sale_columns
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 5, min_peers: int = 5
) -> DataFrame:
    """Find sales priced above `factor` times, or below 1/`factor` of, their peer group's median."""
    peer_stats = median_by(
        sales,
        _PEER_GROUP_KEYS,
        "price",
        "peer_median",
        F.sum("copies").alias("peer_count"),
    )
    price = col("price").cast("double")
    median = col("peer_median")
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    eligible_groups = peer_stats.filter(col("peer_count") >= min_peers)
    return (
        salted_join(sales, eligible_groups, _PEER_GROUP_KEYS, spread_by="tran_uid")
        .select(
            "tran_uid",
            "property_id",
            *_PEER_GROUP_KEYS,
            "price",
            "peer_count",
            "peer_median",
        )
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def find_block_purchases(keyed_sales: DataFrame, min_properties: int = 3) -> DataFrame:
    """Find properties sharing a postcode, sale date and price, taken as the whole block's price."""
    return (
        filter_valid_dates(
            keyed_sales.filter(has_usable_outcode()).filter("price >= 1")
        )
        .groupBy("postcode", "sale_date", "price")
        .agg(
            count_distinct("property_key").alias("property_count"),
            count("*").alias("row_count"),
        )
        .filter(col("property_count") >= min_properties)
        .withColumn("price_per_property", col("price") / col("property_count"))
    )
