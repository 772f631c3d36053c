"""Roll back a faulty monthly file from a store that has since loaded later files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, count, expr, struct

from deedbook.functions.keys import parse_key
from deedbook.functions.prices import total
from deedbook.operators.cleaning import with_key
from deedbook.operators.grouping import first_row_per_group
from deedbook.operators.matching import select_preferred_properties
from deedbook.operators.numbering import compute_high_water_marks, with_last_number
from deedbook.operators.skew import prefilter_by_keys
from deedbook.schema import LOCATION_FIELDS
from deedbook.sources.batches import MissingTableError
from deedbook.sources.scratch import materialise
from deedbook.sources.store import PropertyStore


def retraction_batch_name(month: date) -> str:
    return f"retract-{month}"


def retract_month(store: PropertyStore, month: date) -> None:
    """Delete the month's transactions and any properties it created that are left orphaned.

    A property created by this file is retained if other monthly files have sales for it, and takes
    its address from the earliest of those files. IDs and counters are unchanged, so no ID is
    reused. Retracted rows are archived in `retracted_transactions` and `retracted_properties`.
    Merges into other records cannot be undone.
    """
    properties = store.properties()
    transactions = store.transactions()
    if "file_month" not in properties.columns:
        raise MissingTableError(f"{store.folder.path} has loaded no monthly file")
    in_month = col("file_month").eqNullSafe(month)
    if (
        store.is_finished(retraction_batch_name(month))
        and transactions.filter(in_month).isEmpty()
    ):
        return
    created = materialise(properties.filter(in_month))
    remaining = transactions.filter(~in_month)
    location = struct("file_month", *(f"sold_{name}" for name in LOCATION_FIELDS))
    next_sales = first_row_per_group(
        prefilter_by_keys(remaining, created, "property_id", created.count())
        .filter("file_month IS NOT NULL")
        .withColumn("lateness", bitwise_not("seq")),
        ["property_id"],
        "file_month",
        "lateness",
    ).select("property_id", location.alias("heir"))
    affected = materialise(created.join(next_sales, "property_id", "left"))
    retained = affected.filter("heir IS NOT NULL").withColumns(
        {name: coalesce(f"heir.sold_{name}", name) for name in LOCATION_FIELDS}
        | {"file_month": col("heir.file_month")}
    )
    outcome = expr("IF(heir IS NULL, 'removed', 'inherited')")

    batch = store.begin(retraction_batch_name(month))
    batch.replace(
        "properties", properties.filter(~in_month).unionByName(retained.drop("heir"))
    )
    batch.replace("transactions", remaining)
    batch.append(
        "retracted_properties", affected.withColumn("outcome", outcome).drop("heir")
    )
    batch.append("retracted_transactions", transactions.filter(in_month))
    batch.commit()


def report_retracted_keys(store: PropertyStore, month: date) -> DataFrame:
    """Report the property outcome and remaining monthly sales for each key with retracted sales."""
    batch_name = retraction_batch_name(month)
    properties = store.properties()
    keys = materialise(
        store.read("retracted_transactions", batch_name)
        .groupBy("property_key", "property_id", parse_key()["outcode"].alias("outcode"))
        .agg(count("*").alias("removed_sales"))
    )
    key_count = keys.count()
    outcomes = with_key(store.read("retracted_properties", batch_name)).select(
        "property_key", "outcome"
    )
    remaining = (
        prefilter_by_keys(store.transactions(), keys, "property_key", key_count)
        .filter("file_month IS NOT NULL")
        .groupBy("property_key")
        .agg(count("*").alias("remaining_sales"), total().alias("remaining_price"))
    )
    preferred = select_preferred_properties(
        prefilter_by_keys(with_key(properties), keys, "property_key", key_count)
    )
    return (
        with_last_number(
            keys, compute_high_water_marks(store.counters(), properties), "property_key"
        )
        .join(outcomes, "property_key", "left")
        .join(remaining, "property_key", "left")
        .join(preferred.select("property_key", "postcode"), "property_key", "left")
        .selectExpr(
            "property_key",
            "property_id",
            "coalesce(outcome, 'kept') AS outcome",
            "removed_sales",
            "coalesce(remaining_sales, 0) AS remaining_sales",
            "coalesce(remaining_price, 0) AS remaining_price",
            "postcode",
            "last_number AS high_mark",
        )
    )
