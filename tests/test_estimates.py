"""Check that each approximate query stays within its stated error bound of the exact result."""

import math
import string
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from deedbook.operators.similarity import find_similar_trigram_pairs
from deedbook.plans.estimates import queries
from deedbook.plans.estimates.sampling import sample_properties
from deedbook.plans.inputs import recorded_sales
from tests.compare import collect_sorted_rows, query_shared_table


@pytest.fixture(params=["awkward_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sales(folder):
    return query_shared_table(folder, "recorded_sales")


def test_approx_quantiles_are_observed_prices_within_rank_error(spark, folder, sales):
    sales = sales.dropna(subset=["sale_year", "price"]).query("price >= 1")
    groups = {key: group.price for key, group in sales.groupby(["sale_year", "county"])}
    groups |= {(year, None): group.price for year, group in sales.groupby("sale_year")}
    for year, county, count, *quantiles in queries.approx_price_quantiles(
        spark, folder
    ).collect():
        prices = groups.pop((year, county))
        assert count == len(prices)
        for fraction, estimate in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert (prices == estimate).any()
            assert (prices <= estimate).sum() >= (fraction - 0.01) * count - 1
            assert (prices < estimate).sum() <= (fraction + 0.01) * count + 1
    assert not groups


def test_approx_distinct_counts_roll_up_across_districts_and_years(
    spark, folder, sales
):
    sales = sales.dropna(subset="sale_year")
    groups = {
        (None, None): sales,
        **dict(iter(sales.groupby(["district", "sale_year"]))),
    }
    groups |= {(district, None): group for district, group in sales.groupby("district")}
    groups |= {(None, year): group for year, group in sales.groupby("sale_year")}
    estimates = queries.approx_distinct_properties(spark, folder)
    for district, year, count, estimate in estimates.collect():
        group = groups.pop((district, year))
        assert count == len(group)
        assert estimate == pytest.approx(group.property_key.nunique(), rel=0.05, abs=3)
    assert not groups


def test_finds_all_frequent_values_and_excludes_rare_values(spark, folder, sales):
    frequent_values = collect_sorted_rows(
        queries.approx_frequent_addresses(spark, folder)
    )
    error_bound = 0.0005 * len(sales)
    for field in ("property_key", "postcode", "street"):
        counts = sales[field].value_counts()
        estimates = {
            value: count for name, value, count in frequent_values if name == field
        }
        assert {*counts[counts > 2 * error_bound].index} <= {*estimates}
        assert all(
            counts[v] >= error_bound >= abs(counts[v] - n) for v, n in estimates.items()
        )


def test_key_filter_is_compact_and_has_no_false_negatives(spark, folder, tmp_path):
    stored_keys = query_shared_table(folder, "keyed_properties").property_key
    incoming_counts = query_shared_table(
        folder, "line_sales", "monthly_sales"
    ).property_key.value_counts()
    results = collect_sorted_rows(
        queries.approx_known_key_screen(spark, folder, tmp_path)
    )
    assert {key: count for key, count, _ in results} == incoming_counts.to_dict()

    positives = {key for key, _, might_exist in results if might_exist}
    new_keys = {*incoming_counts.index} - {*stored_keys}
    assert {*incoming_counts.index} - new_keys <= positives
    assert len(positives & new_keys) <= 0.02 * len(new_keys) + 5
    size_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert size_bytes <= 4 * len(stored_keys) + 2048


def test_similar_streets_have_no_false_positives_and_high_recall(spark, folder, sales):
    ascii_upper = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
    true_pairs = set()
    for district, group in sales.groupby("district"):
        streets = sorted(
            {
                street.translate(ascii_upper)
                for street in group.street
                if len(street) >= 3
            }
        )
        trigrams = {
            street: set(zip(street, street[1:], street[2:])) for street in streets
        }
        for left, right in combinations(streets, 2):
            similarity = len(trigrams[left] & trigrams[right]) / len(
                trigrams[left] | trigrams[right]
            )
            if similarity >= 0.75:
                true_pairs.add((district, left, right, similarity))
    actual = collect_sorted_rows(queries.approx_similar_streets(spark, folder))
    assert true_pairs and len(actual) == len({*actual}) and {*actual} <= true_pairs
    assert len(true_pairs) - len(actual) <= max(2, len(true_pairs) / 10)


def test_stratified_sample_keeps_full_history_for_ten_percent_of_each_outcode(
    spark, folder, sales
):
    sample = queries.stratified_property_sample(spark, folder).collect()
    sampled_sales = sales[sales.property_key.isin({row.property_key for row in sample})]
    assert sorted(row.seq for row in sample) == sorted(sampled_sales.seq)
    stratum_sizes, sample_sizes = (
        pdf.groupby("outcode").property_key.nunique() for pdf in (sales, sampled_sales)
    )
    assert sample_sizes.to_dict() == {
        outcode: math.ceil(size / 10) for outcode, size in stratum_sizes.items()
    }


def test_sample_depends_only_on_property_keys(spark, awkward_folder, as_if_large):
    sales = recorded_sales(spark, awkward_folder)
    perturbed_sales = sales.union(sales.filter("price > 100000")).withColumn(
        "seq", -col("seq")
    )
    original_keys, perturbed_keys = (
        sample_properties(df).select("property_key") for df in (sales, perturbed_sales)
    )
    assert {*collect_sorted_rows(original_keys)} == {
        *collect_sorted_rows(perturbed_keys)
    }


def test_similar_pairs_are_independent_of_other_districts(spark):
    streets = spark.range(60).selectExpr(
        "'A' AS district", "'LONG MEADOW ' || id AS street"
    )
    other_streets = spark.range(20_000).selectExpr("'B'", "left(md5(string(id)), 12)")
    isolated_pairs, combined_pairs = (
        find_similar_trigram_pairs(
            df, ["district"], "street", 0.75, miss_rate=0.5
        ).filter("district = 'A'")
        for df in (streets, streets.union(other_streets))
    )
    assert sorted(isolated_pairs.collect()) == sorted(combined_pairs.collect()) != []
