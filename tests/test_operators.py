"""Test the generic operators against brute-force results and under data skew."""

import random
import statistics
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, spark_partition_id

from deedbook.operators import sizing, skew
from deedbook.operators.graph import resolve_chain_ends, connected_components
from deedbook.operators.grouping import last_row_per_group, median_by
from deedbook.operators.ordering import group_and_sort
from deedbook.operators.regression import fit_additive_effects
from deedbook.operators.similarity import find_pairs_within_two_edits
from deedbook.plans.market.queries import repeat_sale_pairs
from deedbook.plans.steps.queries import scan_properties
from tests.builders import frame
from tests.compare import get_query_plan, collect_sorted_rows

NUM_ROWS = 300_000
FIXED_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


def get_max_partition_share(df, column: str) -> float:
    """Return the largest partition's share of `NUM_ROWS` after `column` has been computed."""
    partitions = df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max(column)
    )
    return max(partition.rows for partition in partitions.collect()) / NUM_ROWS


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key -1 and all other keys are unique."""
    return spark.range(NUM_ROWS).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")


def test_salted_join_distributes_hot_key_across_partitions(spark, settings, skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("last"))
    with settings(FIXED_SHUFFLE_CONFIG):
        assert get_max_partition_share(skewed.join(lookup_df, "key"), "last") > 1 / 3
        salted_df = skew.salted_join(skewed, lookup_df, ["key"], spread_by="id")
        assert get_max_partition_share(salted_df, "last") < 0.12


def test_two_sided_salted_join_handles_skew_on_either_side(settings, skewed):
    right_df = skewed.selectExpr("id AS other_id", "-key AS key")
    with settings(FIXED_SHUFFLE_CONFIG):
        joined_df = skew.two_sided_salted_join(
            skewed, right_df, ["key"], left_by="id", right_by="other_id"
        )
        assert get_max_partition_share(joined_df, "other_id") < 0.12
        aggs = count("*"), F.sum("id"), F.sum("other_id")
        assert (
            joined_df.agg(*aggs).first()
            == skewed.join(right_df, "key").agg(*aggs).first()
        )


def test_window_rank_distributes_hot_key_across_partitions(settings, skewed):
    with settings(FIXED_SHUFFLE_CONFIG):
        ranked_df = group_and_sort(skewed, ["key"], ["id"]).rank("rank").rows()
        assert get_max_partition_share(ranked_df, "rank") < 0.12
        assert ranked_df.filter("rank <> IF(key = -1, id / 3 + 1, 1)").isEmpty()


def test_uniform_distribution_has_no_hot_keys(spark):
    uniform_df = spark.range(NUM_ROWS * 10).selectExpr("id % 99 AS key")
    assert skew.find_hot_keys(uniform_df, ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    df = frame(
        spark,
        enumerate([1] * 40 + [2] * 40 + [None] * 40 + [3, 4]),
        "id INT, key BIGINT",
    )
    lookup_df = frame(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key INT, value STRING"
    )
    salted_df = skew.salted_join(df, lookup_df, ["key"], how, spread_by="id")
    assert "_piece" in get_query_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("limit", "fits"), [("1MB", True), ("8000b", True), ("7k", False)]
)
def test_broadcast_threshold_respects_size_units(spark, settings, limit, fits):
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert sizing.fits_broadcast(spark.range(1000)) == fits


def test_prefilter_broadcasts_keys_only_up_to_limit(spark, settings):
    df = spark.range(NUM_ROWS)
    keys_df = spark.range(10)
    with settings({sizing.BROADCAST_KEYS_SETTING: 10}):
        assert skew.prefilter_by_keys(df, keys_df, "id", 10).count() == 10
        assert skew.prefilter_by_keys(df, keys_df, "id", 1_000) is df


def test_bloom_filter_above_broadcast_limit_has_no_false_negatives(spark, settings):
    df = spark.range(NUM_ROWS)
    keys_df = spark.range(400)
    with settings({sizing.BROADCAST_KEYS_SETTING: 100}):
        pruned_df = skew.prefilter_by_keys(df, keys_df, "id", 400)
        assert (
            pruned_df.filter("id < 400").count() == 400
            and pruned_df.count() < NUM_ROWS / 20
        )
        unmatched_df = skew.anti_join_by_key(df, keys_df, "id", 400)
        assert tuple(unmatched_df.selectExpr("count(*)", "min(id)").first()) == (
            NUM_ROWS - 400,
            400,
        )


def test_skew_aware_windows_match_plain_windows(spark, as_if_large):
    choice = random.Random(1).choice
    rows = [
        (n, choice(["hot", "hot", None, f"k{n % 90}"]), choice([n, *[None] * 9]))
        for n in range(400)
    ]
    df = frame(spark, rows, "id INT, key STRING, rare INT")
    grouped = group_and_sort(df, ["key"], ["id"])
    assert grouped.hot is not None
    grouped = (
        grouped.running_total("total", col("id"))
        .size("size")
        .previous("previous", col("rare"))
        .following("following", col("id"))
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        F.sum("id").over(window),
        count("*").over(Window.partitionBy("key")),
        F.max("rare").over(window.rowsBetween(-400, -1)),
        lead("id").over(window),
    )
    assert collect_sorted_rows(grouped.rows()) == collect_sorted_rows(expected_df)


def test_median_is_exact_with_ties_and_even_counts(spark, as_if_large):
    groups = {
        "one": [5],
        "two": [1, 2],
        "tied": [7] * 60 + [9] * 60,
        "many": list(range(101)),
    }
    df = frame(
        spark, [(k, v) for k in groups for v in groups[k]], "key STRING, value BIGINT"
    )
    medians = dict(median_by(df, ["key"], "value", "median").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_median_is_exact_for_hot_key_with_ties_and_high_cardinality(settings, skewed):
    df = skewed.selectExpr("key", "IF(id % 4 = 0, 7, id) AS value")
    values = [7 if n % 4 == 0 else n for n in range(0, NUM_ROWS, 3)]
    with settings(FIXED_SHUFFLE_CONFIG):
        medians = median_by(df, ["key"], "value", "median", F.sum("copies"))
        assert "_slice" in get_query_plan(medians)
        assert medians.filter("key = -1").collect() == [
            (-1, len(values), statistics.median(values))
        ]


def test_last_row_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_query_plan(
        last_row_per_group(skewed, ["key"], "id")
    )


def test_predicate_pushdown_and_column_pruning(spark, awkward_folder):
    assert "EqualTo(district,BIRMINGHAM)" in get_query_plan(
        scan_properties(spark, awkward_folder)
    )
    assert "ppd_cat" not in get_query_plan(repeat_sale_pairs(spark, awkward_folder))


def test_connected_components_handles_long_chains_stars_and_cycles(spark, as_if_large):
    chain = random.Random(2).sample(range(1000), 150)
    star = [(2050, node) for node in range(2000, 2100)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (3001, 3002),
        (3002, 3000),
        (3000, 3001),
        (4000, 4000),
    ]
    result = connected_components(frame(spark, edges + star, "a INT, b INT"), "a", "b")
    assert sorted(result.collect()) == sorted(
        (node, min(nodes))
        for nodes in (chain, range(2000, 2100), range(3000, 3003))
        for node in nodes
        if node != min(nodes)
    )


def test_resolve_chain_ends_returns_terminal_node_or_null_for_cycles(spark):
    cyclic_edges = [(100, 101), (101, 102), (102, 103), (103, 101)]
    edges_df = frame(
        spark, [(n, n + 1) for n in range(70)] + cyclic_edges, "node INT, next INT"
    )
    assert sorted(resolve_chain_ends(edges_df, "node", "next").collect()) == [
        *((n, n + 1, 70, 70 - n) for n in range(70)),
        *((*edge, None, None) for edge in cyclic_edges),
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for n, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[n + 1] + 1,
                    prev_row[n] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("typos_per_street", [70, 15])
def test_finds_all_pairs_within_two_edits(spark, as_if_large, typos_per_street):
    rng = random.Random(3)

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            replacement = rng.choice(["", "A", " ", "\N{HOUSE BUILDING}"])
            text = text[:pos] + replacement + text[pos + rng.randint(0, 1) :]
        return text

    streets = ["ELM ROW", "OAK LANE", "CANAL STREET", "LONG MEADOW GARDENS NORTH"]
    texts = {
        "".join(letters)
        for size in range(1, 5)
        for letters in product("AB", repeat=size)
    }
    texts |= {
        *streets,
        *(add_typos(street) for street in streets for _ in range(typos_per_street)),
    }
    rows = [(1, text) for text in texts] + [(2, "ELM ROW")]
    df = frame(spark, rows, "block INT, street STRING")
    result = find_pairs_within_two_edits(df, ["block"], "street").collect()
    assert sorted(
        (*sorted([r.text, r.other_text]), r.edit_distance) for r in result
    ) == [
        (*pair, distance)
        for pair in combinations(sorted(texts), 2)
        if abs(len(pair[0]) - len(pair[1])) <= 2
        and (distance := edit_distance(*pair)) <= 2
    ]


@pytest.mark.parametrize("max_direct_levels", [500, 0])
def test_additive_effects_match_dense_least_squares(spark, max_direct_levels):
    rng = random.Random(4)
    levels = [
        *rng.sample(list(product("abc", "xyz", "pq")), 12),
        ("island", "own", "p"),
    ]
    cells = [(*cell, rng.randint(1, 9), rng.gauss(12, 1)) for cell in levels]
    schema = "place STRING, year STRING, kind STRING, weight BIGINT, mean DOUBLE"
    cells_df = frame(spark, cells, schema)
    fitted_df = fit_additive_effects(
        cells_df, "place", ["year", "kind"], max_direct_levels
    )

    level_names = sorted({level for cell in levels for level in cell})
    design = np.array(
        [[name in cell for name in level_names] for cell in levels], dtype=float
    )
    sqrt_weights = np.sqrt([cell[3] for cell in cells])
    means = np.array([cell[4] for cell in cells])
    effects = np.linalg.lstsq(
        design * sqrt_weights[:, None], means * sqrt_weights, rcond=None
    )[0]
    fitted = {row[:3]: row.fitted for row in fitted_df.collect()}
    assert fitted == pytest.approx(dict(zip(levels, design @ effects)), abs=1e-9)
