"""Group sales by property key and match them to stored properties."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from deedbook.functions.dates import sale_date
from deedbook.functions.keys import id_number, parse_key
from deedbook.operators.grouping import last_row_per_group
from deedbook.operators.skew import salted_join
from deedbook.schema import LOCATION_FIELDS


def sale_date_order() -> Column:
    """Return a chronological sort key for sales: null dates first, ties in source order."""
    return struct(sale_date(), "seq")


def property_preference_order() -> Column:
    """Return a sort key for stored properties that share a key; the preferred row sorts last.

    The numerically highest ID number is preferred, with ties broken by the latest stored row.
    """
    return struct(id_number(), "doc_id")


def count_sales_per_key(sales: DataFrame) -> DataFrame:
    return sales.groupBy("property_key").agg(count("*").alias("sale_count"))


def aggregate_by_property_key(
    sales: DataFrame, *agg_exprs: Column, newest: Column | str = "seq"
) -> DataFrame:
    """Return one row per key with `outcode`, `first_seq`, `sale_count` and the location fields.

    Postcode, town, district and county all come from the same sale, the latest by `newest`.
    """
    return (
        sales.groupBy("property_key")
        .agg(
            F.min("seq").alias("first_seq"),
            count("seq").alias("sale_count"),
            *agg_exprs,
            max_by(struct(*LOCATION_FIELDS), newest).alias("place"),
        )
        .select("*", parse_key()["outcode"].alias("outcode"), "place.*")
        .drop("place")
    )


def build_postcode_manifest(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct postcodes of the sales, including '', optionally per `group_cols`."""
    return sales.select(*group_cols, "postcode").distinct()


def filter_by_postcodes(
    properties: DataFrame, manifest: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return the stored properties whose full postcode is in the manifest."""
    return salted_join(
        properties, manifest, ["postcode"], "left_semi", spread_by="doc_id", like=like
    )


def select_preferred_properties(
    keyed_properties: DataFrame, *group_cols: str
) -> DataFrame:
    """Deduplicate to the row per key whose ID new sales inherit, preventing join fan-out."""
    return last_row_per_group(
        keyed_properties, ["property_key", *group_cols], property_preference_order()
    )


def match_keys(
    sales: DataFrame,
    keyed_properties: DataFrame,
    *agg_exprs: Column,
    newest: Column | str = "seq"
) -> DataFrame:
    """Run `aggregate_by_property_key` and add the matching property as `stored`.

    `stored` holds the preferred property's ID and location, or null if there is no match. Both
    inputs are unioned into one aggregation, so hot keys on either side are partially aggregated
    before the shuffle.
    """
    candidate = struct(
        property_preference_order().alias("preference"),
        "doc_id",
        "property_id",
        *LOCATION_FIELDS,
    )
    stored_df = keyed_properties.select("property_key", candidate.alias("stored"))
    union_df = sales.unionByName(stored_df, allowMissingColumns=True)
    aggregated_df = aggregate_by_property_key(
        union_df, F.max("stored").alias("stored"), *agg_exprs, newest=newest
    )
    return aggregated_df.filter("sale_count > 0")
