"""Migrate a store to standardised keys, so that spelling variants of an address share one key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deedbook.functions.keys import extract_id_prefix
from deedbook.operators.cleaning import with_key, with_standard_key
from deedbook.operators.current import get_current_properties
from deedbook.operators.grouping import last_row_per_group
from deedbook.operators.matching import property_preference_order
from deedbook.operators.numbering import compute_high_water_marks
from deedbook.operators.skew import salted_join
from deedbook.plans.upkeep.repairs import retire_ids
from deedbook.sources.scratch import materialise
from deedbook.sources.store import STANDARD_KEYS, PropertyStore


def rekey(store: PropertyStore) -> None:
    """Standardise every address and keep one property ID per resulting key.

    The surviving ID is the preferred one among those prefixed with the key's outcode, or among all
    IDs if none match. `rekeyed_ids` lists every former ID with its old and new keys. Subsequent
    loads and merges standardise their sales before matching, and rekeying again is a no-op.
    """
    if store.has_standard_keys():
        return
    properties = store.properties()
    current = with_key(get_current_properties(properties)).withColumnRenamed(
        "property_key", "old_key"
    )
    standardised = materialise(with_standard_key(current))
    prefix_matches_outcode = extract_id_prefix().eqNullSafe(col("outcode"))
    survivors = last_row_per_group(
        standardised,
        ["property_key"],
        prefix_matches_outcode,
        property_preference_order(),
    )

    batch = store.begin("rekey")
    batch.notes[STANDARD_KEYS] = True
    batch.replace("properties", survivors.select(*properties.columns))
    batch.replace("counters", compute_high_water_marks(store.counters(), properties))
    surviving_ids = with_key(batch.written("properties")).selectExpr(
        "property_key", "property_id AS surviving_id"
    )
    id_mapping = salted_join(
        standardised, surviving_ids, ["property_key"], spread_by="doc_id"
    )
    batch.replace(
        "rekeyed_ids",
        id_mapping.select("property_id", "old_key", *surviving_ids.columns),
    )
    retire_ids(store, batch, batch.written("rekeyed_ids"))
    batch.commit()


def rekeyed_ids(store: PropertyStore) -> DataFrame:
    """Return each ID from before rekeying with its surviving ID and that ID's transaction count."""
    transaction_counts = (
        store.transactions().groupBy(col("property_id").alias("surviving_id")).count()
    )
    id_mapping = store.read("rekeyed_ids")
    return salted_join(
        id_mapping,
        transaction_counts,
        ["surviving_id"],
        "left",
        spread_by="property_id",
    ).selectExpr(
        "property_id AS old_property_id",
        "old_key",
        "property_key AS standard_key",
        "surviving_id AS property_id",
        "property_id <> surviving_id AS is_retired",
        "coalesce(count, 0) AS transaction_count",
    )
