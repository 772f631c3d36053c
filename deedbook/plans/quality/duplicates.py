"""Detect property key collisions, duplicate properties and duplicate sale registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, min_by, sort_array

from deedbook.functions.addresses import folded_key
from deedbook.operators.cleaning import filter_valid_dates
from deedbook.operators.current import get_current_properties
from deedbook.operators.grouping import with_page_number
from deedbook.operators.matching import count_sales_per_key
from deedbook.operators.similarity import find_pairs_within_two_edits
from deedbook.operators.sizing import repartition_single_file
from deedbook.operators.skew import salted_join, two_sided_salted_join
from deedbook.sources.scratch import materialise

_DISTINCT_COUNT_COLUMNS = {
    "town_count": "town_city",
    "county_count": "county",
    "type_count": "ptype",
    "postcode_count": "postcode",
}


def find_conflicting_keys(sales: DataFrame) -> DataFrame:
    """Find keys whose sales conflict on town, county or type. Postcode-only changes are expected."""
    distinct_counts = [
        expr(f"count(DISTINCT nullif({column}, '')) AS {name}")
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        sales.groupBy("property_key", *_DISTINCT_COUNT_COLUMNS.values())
        .count()
        .groupBy("property_key")
        .agg(F.sum("count").alias("sale_count"), *distinct_counts)
        .filter("greatest(town_count, county_count, type_count) > 1")
    )


def find_spelling_variants(sales: DataFrame) -> DataFrame:
    """Find keys that differ only in case, spacing or full stops, with their most common variant."""
    key_counts = materialise(
        count_sales_per_key(sales).withColumn("folded_key", folded_key())
    )
    variant_groups = (
        key_counts.groupBy("folded_key")
        .agg(
            count("*").alias("variant_count"),
            expr("min_by(property_key, (-sale_count, property_key)) AS usual_key"),
        )
        .filter("variant_count > 1")
    )
    return salted_join(
        key_counts, variant_groups, ["folded_key"], spread_by="property_key"
    ).select("property_key", "folded_key", "sale_count", "variant_count", "usual_key")


def find_street_typo_pairs(properties: DataFrame) -> DataFrame:
    """Find stored ID pairs with the same postcode, PAON and SAON, and streets 1 or 2 edits apart.

    Distinct streets are paired first, so IDs that share a spelling are never compared.
    """
    blocking_keys = ["postcode", "paon", "saon"]
    addresses = materialise(
        get_current_properties(properties)
        .filter("postcode <> '' AND paon <> '' AND street <> ''")
        .select("property_id", *blocking_keys, "street")
    )
    street_pairs = find_pairs_within_two_edits(addresses, blocking_keys, "street")
    records = addresses.selectExpr(
        *blocking_keys, "street AS text", "struct(property_id, street) AS one"
    )
    other_records = records.withColumnsRenamed({"text": "other_text", "one": "other"})
    partial_pairs = materialise(
        salted_join(records, street_pairs, [*blocking_keys, "text"], spread_by="one")
    )
    pairs = two_sided_salted_join(
        other_records,
        partial_pairs,
        [*blocking_keys, "other_text"],
        left_by="other",
        right_by="one",
    )
    return pairs.selectExpr(
        "least(one, other).property_id AS left_id",
        "greatest(one, other).property_id AS right_id",
        "postcode",
        "least(one, other).street AS left_street",
        "greatest(one, other).street AS right_street",
        "edit_distance",
    )


def find_duplicate_registrations(
    sales: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Find sales with the same property, date and price under multiple transaction IDs.

    Repeated rows are deduplicated map-side, so only distinct IDs reach the collected list, which
    must fit in a single task. With `page_size`, longer lists are split into one row per `page`.
    """
    sale_keys = ["property_key", "sale_date", "price"]
    valid_sales = filter_valid_dates(
        repartition_single_file(sales, "seq").filter("price >= 1 AND tran_uid <> ''")
    )
    sorted_uids = sort_array(collect_set("tran_uid")).alias("tran_uids")
    summary_aggs = count("*").alias("row_count"), min_by("tran_uid", "seq").alias(
        "first_tran_uid"
    )
    if not page_size:
        return (
            valid_sales.groupBy(*sale_keys)
            .agg(sorted_uids, *summary_aggs)
            .filter("size(tran_uids) > 1")
        )
    valid_sales = materialise(valid_sales.select(*sale_keys, "tran_uid", "seq"))
    has_multiple_uids = (F.min("tran_uid") < F.max("tran_uid")).alias("is_doubled")
    duplicates = (
        valid_sales.groupBy(*sale_keys)
        .agg(*summary_aggs, has_multiple_uids)
        .filter("is_doubled")
        .drop("is_doubled")
    )
    distinct_uids = valid_sales.select(*sale_keys, "tran_uid").distinct()
    distinct_uids = materialise(
        salted_join(
            distinct_uids, duplicates, sale_keys, spread_by="tran_uid", like=valid_sales
        )
    )
    paginated = with_page_number(distinct_uids, sale_keys, ["tran_uid"], page_size)
    return paginated.groupBy(*duplicates.columns, "page").agg(sorted_uids)
