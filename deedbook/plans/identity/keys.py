"""Identify properties by the keys of their sales. Input sales must be cleaned and keyed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from deedbook.functions.dates import sale_date
from deedbook.functions.keys import parse_key
from deedbook.operators.graph import connected_components
from deedbook.operators.numbering import generate_property_ids
from deedbook.operators.skew import salted_join
from deedbook.schema import KEY_FIELDS, NAME_FIELDS, LOCATION_FIELDS
from deedbook.sources.scratch import materialise

# Candidate keys: the current key, a stricter one, and variants that each omit one field.
KEY_DESIGNS = {
    "standard": KEY_FIELDS,
    "full_postcode": (*NAME_FIELDS, "postcode"),
    **{
        f"no_{omitted}": tuple(f for f in KEY_FIELDS if f != omitted)
        for omitted in KEY_FIELDS
    },
}


def assign_ids_by_first_sale(sales: DataFrame, counters: DataFrame) -> DataFrame:
    """Assign an ID to each key in order of first sale, so IDs stay stable as rows are appended."""
    keys = sales.groupBy("property_key", "outcode").agg(F.min("seq").alias("first_seq"))
    return generate_property_ids(keys, counters, "first_seq", like=sales).selectExpr(
        "property_key", "outcode", "first_seq", "id_number", "new_id AS property_id"
    )


def get_latest_locations(sales: DataFrame) -> DataFrame:
    """Return each key's location from its latest sale, flagging if its last input line differs."""
    sale = struct("sale_date", "seq", "place")
    return (
        sales.withColumns({"sale_date": sale_date(), "place": struct(*LOCATION_FIELDS)})
        .groupBy("property_key")
        .agg(F.max(sale).alias("newest"), max_by("place", "seq").alias("last_place"))
        .selectExpr(
            "property_key",
            "newest.seq",
            "newest.sale_date",
            "newest.place.*",
            "newest.place <> last_place AS differs_from_last",
        )
    )


def compare_key_designs(
    sales: DataFrame, designs: dict[str, tuple[str, ...]] = KEY_DESIGNS
) -> DataFrame:
    """Measure each key design's granularity and how often it mixes postcodes or property types.

    Sales are pre-aggregated to distinct addresses so that all designs share one scan. A group is
    mixed when its minimum and maximum values differ, which avoids a distinct count.
    """
    fields = sorted({"postcode", "ptype"}.union(*designs.values()))
    stack_args = ", ".join(
        f"'{name}', concat_ws(',', {', '.join(key_fields)})"
        for name, key_fields in designs.items()
    )
    groups = (
        sales.groupBy(*fields)
        .count()
        .selectExpr(
            f"stack({len(designs)}, {stack_args}) AS (design, key)",
            "count",
            "nullif(postcode, '') AS postcode",
            "nullif(ptype, '') AS ptype",
        )
        .groupBy("key", "design")
        .agg(
            F.sum("count").alias("sales"),
            (F.min("postcode") < F.max("postcode")).alias("mixed_postcode"),
            (F.min("ptype") < F.max("ptype")).alias("mixed_type"),
        )
    )
    all_designs = sales.sparkSession.tvf.explode(lit(list(designs))).toDF("design")
    return (
        groups.unionByName(all_designs, allowMissingColumns=True)
        .groupBy("design")
        .agg(
            count("sales").alias("group_count"),
            count_if(col("sales") == 1).alias("single_sale_groups"),
            coalesce(F.max("sales"), lit(0)).alias("largest_group"),
            count_if("mixed_postcode").alias("mixed_postcode_groups"),
            count_if("mixed_type").alias("mixed_type_groups"),
        )
    )


def _blocking_key(location_col: str, *extra_cols: str) -> Column:
    """Build a blocking key from house, flat, street and location; null if the location is empty."""
    parts = (lit(location_col), "paon", "saon", "street", *extra_cols, location_col)
    return when(col(location_col) != "", concat_ws(",", *parts))


def cluster_property_keys(sales: DataFrame) -> DataFrame:
    """Cluster keys that refer to the same property after a change of locality or outcode.

    Keys are linked when the same house, flat and street appear in the same full postcode, or in
    the same locality of the same town. Each key is linked to the lowest key with the same blocking
    key, which yields the same connected components as linking every pair.
    """
    variants = materialise(
        sales.groupBy("property_key", "postcode", "town_city").count()
    )
    postcode_key = _blocking_key("postcode")
    town_key = _blocking_key("town_city", "locality")
    blocking_keys = (
        variants.withColumns(parse_key())
        .filter("paon <> '' AND street <> ''")
        .select("property_key", explode(array(postcode_key, town_key)).alias("clue"))
        .filter("clue IS NOT NULL")
    )
    shared_blocks = (
        blocking_keys.groupBy("clue")
        .agg(
            F.min("property_key").alias("lowest_key"),
            F.max("property_key").alias("highest_key"),
        )
        .filter("lowest_key < highest_key")
    )
    edges = salted_join(
        blocking_keys.distinct(),
        shared_blocks,
        ["clue"],
        spread_by="property_key",
        like=blocking_keys,
    )
    components = connected_components(edges, "property_key", "lowest_key")

    sales_per_key = variants.groupBy("property_key").agg(F.sum("count").alias("sales"))
    members = materialise(
        sales_per_key.join(
            components.withColumnRenamed("node", "property_key"), "property_key", "left"
        )
    )
    # The root (lowest key) of a cluster has no component row, so it is added to the totals separately.
    non_root_groups = members.filter("component IS NOT NULL").groupBy("component")
    clusters = (
        non_root_groups.agg(
            count("*").alias("other_keys"), F.sum("sales").alias("other_sales")
        )
        .join(members.selectExpr("property_key AS component", "sales"), "component")
        .selectExpr(
            "component AS cluster_key", "other_keys", "other_sales + sales AS all_sales"
        )
    )
    labelled = members.withColumn("cluster_key", coalesce("component", "property_key"))
    return salted_join(
        labelled, clusters, ["cluster_key"], "left", spread_by="property_key"
    ).selectExpr(
        "property_key",
        "cluster_key",
        "coalesce(other_keys, 0) + 1 AS cluster_keys",
        "coalesce(all_sales, sales) AS cluster_sales",
    )
