"""Deterministic sampling at the property level."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from deedbook.operators.ordering import group_and_sort
from deedbook.operators.skew import salted_join


def sample_properties(
    sales: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Return all sales for exactly one in `downsample_factor` keys per outcode, rounded up.

    Keys are selected in hash order, so for a given seed the sample depends only on the set of keys.
    """
    keys = sales.select("outcode", "property_key").distinct()
    hashed_keys = keys.withColumn("draw", xxhash64(lit(seed), "property_key"))
    sampled_keys = (
        group_and_sort(hashed_keys, ["outcode"], ["draw", "property_key"], like=sales)
        .running_total("position", lit(1))
        .size("keys")
        .rows()
        .filter((col("position") - 1) * downsample_factor < col("keys"))
        .select("property_key")
    )
    sampled_sales = salted_join(
        sales, sampled_keys, ["property_key"], "left_semi", spread_by="seq"
    )
    return sampled_sales.select(*sales.columns)
