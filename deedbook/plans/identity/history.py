"""Postcode and place name history, derived from each property's sales in date order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct, when

from deedbook.functions.keys import has_usable_outcode
from deedbook.operators.cleaning import filter_valid_dates
from deedbook.operators.graph import resolve_chain_ends
from deedbook.operators.grouping import first_row_per_group
from deedbook.operators.ordering import OrderedGroups, group_and_sort
from deedbook.schema import KEY_FIELDS, LOCATION_FIELDS


def _group_sales_by_key(sales: DataFrame, column: str) -> OrderedGroups:
    dated_sales = filter_valid_dates(sales).select(
        "property_key", "sale_date", "seq", column
    )
    return group_and_sort(
        dated_sales, ["property_key"], ["sale_date", "seq"], like=sales
    )


def find_postcode_transitions(sales: DataFrame) -> DataFrame:
    """Aggregate postcode changes between consecutive sales of a property, by old and new postcode."""
    ordered_sales = _group_sales_by_key(sales.filter(has_usable_outcode()), "postcode")
    return (
        ordered_sales.previous("old_postcode", col("postcode"))
        .rows()
        .filter("old_postcode <> postcode")
        .groupBy("old_postcode", col("postcode").alias("new_postcode"))
        .agg(
            count("*").alias("move_count"),
            count_distinct("property_key").alias("property_count"),
            F.min("sale_date").alias("first_seen"),
            F.max("sale_date").alias("last_seen"),
        )
    )


def resolve_postcode_successors(transitions: DataFrame) -> DataFrame:
    """Map each replaced postcode to its successor and to the current postcode ending the chain.

    A transition counts only if it has more properties than the reverse transition. Among a
    postcode's outgoing transitions, the one with the most properties determines its successor.
    """
    bidirectional = transitions.selectExpr("""stack(
            2,
            old_postcode, new_postcode, property_count, 0L,
            new_postcode, old_postcode, 0L, property_count
        ) AS (postcode, successor, there, back)""")
    dominant_transitions = (
        bidirectional.groupBy("postcode", "successor")
        .agg(F.sum("there").alias("there"), F.sum("back").alias("back"))
        .filter("there > back")
    )
    successors = first_row_per_group(
        dominant_transitions, ["postcode"], -col("there"), "successor"
    )
    chains = resolve_chain_ends(
        successors.select("postcode", "successor"), "postcode", "successor"
    )
    return chains.selectExpr(
        "postcode",
        "successor",
        "chain_end AS current_postcode",
        "CAST(steps AS INT) AS step_count",
    )


def build_address_versions(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive sales at the same location."""
    is_new_version = expr("CAST(place IS DISTINCT FROM previous_place AS INT)")
    versioned = (
        _group_sales_by_key(
            sales.withColumn("place", struct(*LOCATION_FIELDS)), "place"
        )
        .previous("previous_place", col("place"))
        .following("next_date", col("sale_date"))
        .running_total("version_no", is_new_version)
        .rows()
    )
    is_closed = count("next_date") == count("*")
    return (
        versioned.groupBy("property_key", "version_no", "place")
        .agg(
            F.min("sale_date").alias("valid_from"),
            when(is_closed, F.max("next_date")).alias("valid_to"),
            count("*").alias("sale_count"),
        )
        .select(
            "property_key",
            "version_no",
            "place.*",
            "valid_from",
            "valid_to",
            "sale_count",
        )
    )


def find_building_and_flat_sales(sales: DataFrame) -> DataFrame:
    """Find buildings sold both with and without a flat name, whose keys therefore overlap.

    `pattern` is `divided` if all whole-building sales precede the first flat sale, as in a
    conversion, and `joined` if they all follow the last flat sale. Otherwise it is `mixed`,
    which suggests a freehold sale or missing flat names.
    """
    building_fields = [name for name in KEY_FIELDS if name != "saon"]
    aggregations = [
        expr(
            f"{agg_expr} FILTER (WHERE saon {operator} '') AS {alias_template.format(kind)}"
        )
        for kind, operator in (("whole", "="), ("flat", "<>"))
        for agg_expr, alias_template in (
            ("sum(sales)", "{}_sales"),
            ("min(first_date)", "first_{}_date"),
            ("max(last_date)", "last_{}_date"),
        )
    ]
    pattern = (
        when(expr("last_whole_date < first_flat_date"), "divided")
        .when(expr("last_flat_date < first_whole_date"), "joined")
        .otherwise("mixed")
    )
    return (
        filter_valid_dates(
            sales.filter(has_usable_outcode()).filter("paon <> '' AND street <> ''")
        )
        .groupBy(*KEY_FIELDS)
        .agg(
            count("*").alias("sales"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
        .groupBy(*building_fields)
        .agg(expr("count_if(saon <> '') AS flat_count"), *aggregations)
        .filter("whole_sales > 0 AND flat_sales > 0")
        .withColumn("pattern", pattern)
    )
