"""Match incoming sales to stored properties. Both inputs must have a `property_key` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, size, struct, when

from deedbook.operators.grouping import with_page_number, collect_ordered_list
from deedbook.operators.matching import (
    property_preference_order,
    build_postcode_manifest,
    select_preferred_properties,
)
from deedbook.operators.skew import prefilter_by_keys, salted_join
from deedbook.sources.scratch import materialise


def key_index(properties: DataFrame) -> DataFrame:
    """Map each key to the stored property that new sales match, with candidate row and ID counts."""
    preferred = max_by(struct("property_id", "doc_id", "postcode"), col("preference"))
    return (
        properties.groupBy("property_key", "property_id")
        .agg(
            F.max("doc_id").alias("doc_id"),
            max_by("postcode", "doc_id").alias("postcode"),
            count("*").alias("rows"),
        )
        .withColumn("preference", property_preference_order())
        .groupBy("property_key")
        .agg(
            preferred.alias("row"),
            F.sum("rows").alias("row_count"),
            count("*").alias("id_count"),
        )
        .select("property_key", "row.*", "row_count", "id_count")
    )


def find_candidates_per_file(properties: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the stored properties in the postcodes referenced by each monthly file."""
    return salted_join(properties, manifests, ["postcode"], spread_by="doc_id").select(
        "file_month", "doc_id", "property_id", "postcode", "property_key"
    )


def cogroup(
    sales: DataFrame, properties: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Collect the transaction IDs and stored property IDs for each key in either input.

    A key's lists form a single row, so they must fit in one task. If `page_size` is set, a key with
    more entries is split into several rows, numbered by `page`, and `side` is computed per page.
    """
    entries = sales.selectExpr("property_key", "seq", "tran_uid AS id").unionByName(
        properties.selectExpr("property_key", "doc_id", "property_id AS id"),
        allowMissingColumns=True,
    )
    group_cols = ["property_key"]
    if page_size:
        entries = with_page_number(
            materialise(entries), group_cols, ["seq", "doc_id"], page_size
        )
        group_cols = ["property_key", "page"]
    side = (
        when(size("property_ids") == 0, "batch_only")
        .when(size("tran_uids") == 0, "store_only")
        .otherwise("both")
    )
    return (
        entries.groupBy(*group_cols)
        .agg(
            collect_ordered_list("id", "seq").alias("tran_uids"),
            collect_ordered_list("id", "doc_id").alias("property_ids"),
        )
        .withColumn("side", side)
    )


def find_lookup_mismatches(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Find monthly sales that a lookup by their file's postcodes would miss or match differently."""
    sales = materialise(sales.select("seq", "file_month", "property_key", "postcode"))
    prefiltered = prefilter_by_keys(properties, sales, "property_key", sales.count())
    stored_properties = materialise(
        prefiltered.select("doc_id", "property_id", "postcode", "property_key")
    )

    key_lookup = select_preferred_properties(stored_properties).selectExpr(
        "property_key", "property_id AS id_by_key"
    )
    candidates = find_candidates_per_file(
        stored_properties, build_postcode_manifest(sales, "file_month")
    )
    postcode_lookup = select_preferred_properties(candidates, "file_month").selectExpr(
        "property_key", "file_month", "property_id AS id_by_postcode"
    )
    matched_sales = salted_join(sales, key_lookup, ["property_key"], spread_by="seq")
    comparison = salted_join(
        matched_sales,
        postcode_lookup,
        ["property_key", "file_month"],
        "left",
        spread_by="seq",
        like=sales,
    )
    return comparison.filter("id_by_postcode IS DISTINCT FROM id_by_key").select(
        *sales.columns, "id_by_key", "id_by_postcode"
    )
