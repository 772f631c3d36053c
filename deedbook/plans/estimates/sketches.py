"""Fixed-size sketches, built per task and then merged, so no task has to hold a whole group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
    year,
)

from deedbook.operators.cleaning import filter_valid_dates

PERCENTILES = (10, 50, 90, 99)


def compute_price_quantiles(sales: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate price percentiles per year and county, and per year overall (null county)."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx("price", fractions, math.ceil(1 / rank_error))
    return (
        filter_valid_dates(sales.filter("price >= 1"))
        .withColumn("sale_year", year("sale_date"))
        .groupingSets([["sale_year", "county"], ["sale_year"]], "sale_year", "county")
        .agg(count("*").alias("sale_count"), quantiles.alias("quantiles"))
        .withColumns({f"p{p}": col("quantiles")[i] for i, p in enumerate(PERCENTILES)})
        .drop("quantiles")
    )


def build_property_sketches(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of the property keys sold per district and year.

    At the default precision a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    return (
        filter_valid_dates(sales)
        .groupBy("district", year("sale_date").alias("sale_year"))
        .agg(
            count("*").alias("sale_count"),
            hll_sketch_agg("property_key", precision).alias("sketch"),
        )
    )


def combine_property_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct properties per district and year. Null marks a total over that dimension."""
    return sketches.cube("district", "sale_year").agg(
        F.sum("sale_count").alias("sale_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_properties"),
    )


def find_frequent_values(
    sales: DataFrame, fields: Sequence[str], min_support: float = 0.001
) -> DataFrame:
    """Find all field values with a relative frequency above `min_support`, and none below half of it.

    A frequent-items sketch tracking k values has a count error of at most 3.5 / k of the rows. The
    sketch is sized to limit that error to a quarter of `min_support`, and the cutoff lies midway
    between the two bounds.
    """
    max_items_tracked = math.ceil(3.5 / (min_support / 4))
    top_k = math.ceil(2 / min_support)
    # Merge sketches in two stages so that no single task receives one from every other task.
    merge_bucket = (spark_partition_id() % 256).alias("relay")
    partial_sketch = expr(
        f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"
    )
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch")
    return (
        sales.unpivot([], list(fields), "field_name", "value")
        .select("*", merge_bucket)
        .groupBy("field_name", "relay")
        .agg(count("*").alias("rows"), partial_sketch)
        .groupBy("field_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch)
        .selectExpr(
            "field_name",
            "rows",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (field_value, approx_count)",
        )
        .filter(col("approx_count") >= 0.75 * min_support * col("rows"))
        .drop("rows")
    )
