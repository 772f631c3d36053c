"""Generate deterministic property IDs as a gapless sequence within each outcode.

Each ID number is the outcode's counter plus the row's position in a fixed sort order. It therefore
depends only on the data, not on partitioning or task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from deedbook.functions.keys import format_property_id, id_number, extract_id_prefix
from deedbook.operators.ordering import group_and_sort
from deedbook.operators.skew import salted_join


def parse_id_numbers(df: DataFrame) -> DataFrame:
    """Parse `property_id` into `outcode` and `id_number`; non-standard IDs yield nulls."""
    return df.select(
        extract_id_prefix().alias("outcode"), id_number().alias("id_number")
    )


def advance_counters(counters: DataFrame, id_numbers: DataFrame) -> DataFrame:
    """Advance each outcode's counter to its maximum `id_number`, preserving other counters."""
    return (
        counters.unionByName(
            id_numbers.selectExpr("outcode", "id_number AS last_number")
        )
        .groupBy("outcode")
        .agg(expr("max(last_number) AS last_number"))
        .filter("last_number IS NOT NULL")
    )


def compute_high_water_marks(counters: DataFrame, properties: DataFrame) -> DataFrame:
    """Return high-water marks that are safe even if a counter is missing or lags the stored IDs."""
    return advance_counters(counters, parse_id_numbers(properties))


def with_last_number(
    df: DataFrame, counters: DataFrame, spread_by: str, like: DataFrame | None = None
) -> DataFrame:
    """Add the `last_number` of each row's outcode, or 0 if its counter is missing or negative."""
    joined_df = salted_join(
        df, counters, ["outcode"], "left", spread_by=spread_by, like=like
    )
    return joined_df.withColumn("last_number", expr("greatest(last_number, 0)"))


def generate_property_ids(
    df: DataFrame,
    counters: DataFrame,
    order: str,
    needs_id: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `id_number` and `new_id`, continuing the sequence from each outcode's counter.

    `order` must name a column that is unique within an outcode. Rows where `needs_id` is false
    get nulls and do not consume a sequence number.
    """
    needs_id = lit(True) if needs_id is None else needs_id
    numbered_groups = group_and_sort(df, ["outcode"], [order], like).running_total(
        "_position", needs_id.cast("int")
    )
    joined_df = with_last_number(
        numbered_groups.rows(), counters, order, df if like is None else like
    )
    sequence_number = when(needs_id, expr("last_number + _position"))
    id_columns = {
        "id_number": sequence_number,
        "new_id": format_property_id(col("outcode"), sequence_number),
    }
    return joined_df.withColumns(id_columns).drop("_position", "last_number")
