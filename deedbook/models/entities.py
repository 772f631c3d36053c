"""Entity resolution of sales into dwellings, using match rules validated on reviewed pairs.

A rule matches addresses that agree on a set of normalised fields. Rules are selected greedily,
each evaluated on the reviewed pairs that no previously selected rule matches. Every sale is then
linked to the first sale in its block under each rule, which avoids pairwise comparisons however
large the block is. Only reviewed sales are shuffled with their addresses; all others are linked
using just hashes and `seq`.
"""

from collections import Counter
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from deedbook.functions.keys import extract_outcode
from deedbook.operators.cleaning import with_column_no_pushdown
from deedbook.operators.graph import connected_components
from deedbook.operators.ordering import group_and_sort
from deedbook.operators.skew import prefilter_by_keys, salted_join
from deedbook.plans.quality.mending import normalise_spelling
from deedbook.schema import ADDRESS_FIELDS
from deedbook.sources.scratch import materialise

# Fields that must match, strictest rule first. A field ending in ? may be empty on both sides.
MATCH_RULES = (
    "paon saon? street? locality? outcode",
    "paon saon? postcode",
    "paon saon? street locality? town_city",
    "paon saon? street outcode",
    "paon saon? street town_city",
    "paon saon? street locality",
    "paon saon? street district",
    "paon postcode",
)
_RULE_FIELDS = [rule.replace("?", "").split() for rule in MATCH_RULES]
# The blocking key is a 128-bit hash stored as two 64-bit columns.
_BLOCKING_KEY_COLUMNS = ("upper_half", "lower_half")
# Fraction of sales sampled to detect skewed blocks. Affects only partitioning, not results.
_SEARCHED_SHARE = 0.05


def _with_address(sales: DataFrame) -> DataFrame:
    """Add `address`, a struct of the normalised fields that the rules compare."""
    normalised = normalise_spelling(sales).withColumn(
        "outcode", extract_outcode("postcode")
    )
    return with_column_no_pushdown(
        normalised, "address", struct(*sorted(set().union(*_RULE_FIELDS)))
    )


def _rule_applies(rule: int) -> Column:
    """Check that all of the rule's required fields are non-empty in `address`."""
    required_fields = (
        name for name in MATCH_RULES[rule].split() if not name.endswith("?")
    )
    return reduce(and_, (col("address")[name] != "" for name in required_fields))


def _no_rule_applies(rules: Iterable[int]) -> Column:
    return ~reduce(or_, map(_rule_applies, rules), lit(False))


def _count_rule_agreements(reviews: DataFrame, sales: DataFrame) -> list:
    """Count reviewed pairs, grouped by which rules match them and by label."""
    reviewed_seqs = reviews.selectExpr("explode(array(left_seq, right_seq)) AS seq")
    reviewed_seqs = reviewed_seqs.withColumn(
        "seq", col("seq").try_cast(sales.schema["seq"].dataType)
    )
    reviewed_sales = prefilter_by_keys(
        sales, reviewed_seqs, "seq", reviewed_seqs.count()
    )
    addresses = materialise(_with_address(reviewed_sales).select("seq", "address"))
    pairs = reviews
    for join_key, alias in (("left_seq", "address"), ("right_seq", "other")):
        pairs = salted_join(
            pairs,
            addresses.toDF(join_key, alias),
            [join_key],
            spread_by="review_id",
            like=reviews,
        )
    rule_matches = [
        _rule_applies(rule)
        & expr(" AND ".join(f"address.{name} = other.{name}" for name in fields))
        for rule, fields in enumerate(_RULE_FIELDS)
    ]
    return pairs.groupBy(array(*rule_matches), "same_property").count().collect()


def choose_rules(agreements: list, min_precision: float) -> list[int]:
    """Return the indices of rules whose smoothed precision on new matches meets `min_precision`."""
    selected_rules = []
    for rule in range(len(MATCH_RULES)):
        new_matches = Counter()
        for rule_matches, label, count in agreements:
            if rule_matches[rule] and not any(
                rule_matches[earlier] for earlier in selected_rules
            ):
                new_matches[label] += count
        if (new_matches[True] + 1) / (new_matches.total() + 2) >= min_precision:
            selected_rules.append(rule)
    return selected_rules


def _blocking_key(kind: int, fields: Iterable[str]) -> Column:
    values = lit(kind), *fields
    return struct(
        *(xxhash64(lit(name), *values).alias(name) for name in _BLOCKING_KEY_COLUMNS)
    )


def _explode_blocking_keys(sales: DataFrame, rules: list[int]) -> DataFrame:
    """Return one row per sale and blocking key, using the exact address if no rule applies.

    A rule is skipped where a looser rule on a subset of its fields applies, because the looser
    rule's block already contains all of its matches.
    """
    blocking_keys = [when(_no_rule_applies(rules), col("as_written"))]
    for rule in rules:
        fields = _RULE_FIELDS[rule]
        looser_rules = (
            other for other in rules if set(_RULE_FIELDS[other]) < set(fields)
        )
        key = _blocking_key(rule, (f"address.{name}" for name in fields))
        blocking_keys.append(
            when(_rule_applies(rule) & _no_rule_applies(looser_rules), key)
        )
    addresses = _with_address(
        sales.withColumn("as_written", _blocking_key(-1, ADDRESS_FIELDS))
    )
    exploded = addresses.select("seq", explode(array(*blocking_keys)).alias("block"))
    return exploded.filter("block IS NOT NULL").select("seq", "block.*")


def _build_links(sales: DataFrame, rules: list[int]) -> DataFrame:
    """Link each `seq` to the `first` sale of each of its multi-sale blocks; `node` is the lowest.

    Most sales have a single `first`. They inherit their node's component and add no graph edge.
    """
    sampled_keys = _explode_blocking_keys(sales.sample(_SEARCHED_SHARE, seed=0), rules)
    blocks = group_and_sort(
        _explode_blocking_keys(sales, rules),
        _BLOCKING_KEY_COLUMNS,
        ["seq"],
        like=sampled_keys,
    )
    shared_blocks = (
        blocks.lowest("first", col("seq")).size("sales").rows().filter("sales > 1")
    )
    links = shared_blocks.select("seq", "first").repartition("seq").distinct()
    return links.withColumn("node", F.min("first").over(Window.partitionBy("seq")))


def _assign_entities(sales: DataFrame, rules: list[int]) -> DataFrame:
    """Return one row per `seq`, with `entity_seq` and `entity_sales`."""
    links = materialise(_build_links(sales, rules))
    nodes = links.filter("first = node").drop("first")
    members = (
        sales.groupBy("seq")
        .agg(F.count("*").alias("copies"))
        .join(nodes, "seq", "left")
    )
    components = connected_components(links, "node", "first")
    resolved = materialise(
        salted_join(
            members.withColumn("node", coalesce("node", "seq")),
            components,
            ["node"],
            "left",
            spread_by="seq",
            like=nodes,
        ).selectExpr("seq", "copies", "coalesce(component, node) AS entity_seq")
    )
    entity_sizes = resolved.groupBy("entity_seq").agg(
        F.sum("copies").alias("entity_sales")
    )
    return salted_join(resolved, entity_sizes, ["entity_seq"], spread_by="seq").drop(
        "copies"
    )


def resolve_entities(
    sales: DataFrame, reviews: DataFrame, min_precision: float = 0.7
) -> DataFrame:
    """Return each keyed sale with its dwelling's first `seq` (`entity_seq`) and `entity_sales`.

    Sales with identical addresses always resolve to the same entity. Rule selection needs both
    positive and negative reviews of existing sales; otherwise each `property_key` is one dwelling.
    `sales` is read several times, so it should be a plain file scan.
    """
    sale_keys = sales.select("seq", "property_key")
    addresses = sales.select("seq", *ADDRESS_FIELDS)
    agreements = _count_rule_agreements(
        reviews.filter("same_property IS NOT NULL"), addresses
    )
    if len({label for _, label, _ in agreements}) == 2:
        resolved = sale_keys.join(
            _assign_entities(addresses, choose_rules(agreements, min_precision)), "seq"
        )
    else:
        entities = sale_keys.groupBy("property_key").agg(
            F.min("seq").alias("entity_seq"), F.count("*").alias("entity_sales")
        )
        resolved = salted_join(sale_keys, entities, ["property_key"], spread_by="seq")
    return resolved.select(*sale_keys.columns, "entity_seq", "entity_sales")
