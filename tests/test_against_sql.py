"""Check that each query with a reference SQL statement returns the same rows as that SQL."""

import re

import pytest

from deedbook.catalogue import get_all_queries
from deedbook.crosscheck import has_sql, load_sql
from tests.compare import assert_matches_sql, get_query_plan

QUERIES = get_all_queries()


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the DataFrames written during a test, including intermediate tables."""
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    write_spy = property(lambda df: written_dfs.append(df) or get_writer(df))
    monkeypatch.setattr(df_class, "write", write_spy)
    return written_dfs


@pytest.mark.parametrize("name", list(filter(has_sql, QUERIES)))
def test_matches_sql_on_edge_cases_with_skew_handling(
    spark, awkward_folder, as_if_large, written, name
):
    result = QUERIES[name](spark, awkward_folder)
    for df in (*written, result):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(df, "simple")
        )
    assert assert_matches_sql(result, load_sql(name), awkward_folder) > 0


@pytest.mark.parametrize(
    "name",
    [
        "historical_load_county",
        "historical_load_district",
        "monthly_update_staged",
        "monthly_update_by_key",
        "apply_record_status",
        "lookup_mode_differences",
        "publish_sales_table",
        "property_address_history",
        "property_identity_clusters",
        "postcode_successor_chains",
        "similar_address_pairs",
        "annual_price_growth",
        "rolling_market_activity",
        "comparable_sales_valuation",
        "stream_district_month_totals",
        "stream_previous_price",
        "merge_second_store",
        "rekey_store",
        "retract_monthly_file",
        "price_revision_history",
    ],
)
def test_matches_sql_on_sample_data(spark, sample_folder, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, sample_folder), load_sql(name), sample_folder
        )
        > 0
    )


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("monthly_update_staged", 0),
        ("ingest_monthly", 0),
        ("property_identity_clusters", 0),
        ("postcode_successor_chains", 0),
        ("key_design_comparison", 7),
        ("field_profile", 16),
        ("holding_period_survival", 0),
        ("location_time_price_effects", 0),
        ("approx_distinct_properties", 0),
        ("approx_known_key_screen", 0),
        ("stream_closed_month_totals", 0),
        ("price_valuation_model", 0),
        ("property_type_classifier", 0),
        ("address_match_model", 0),
        ("outcode_market_segments", 0),
        ("district_volume_forecast", 0),
        ("resale_propensity", 0),
        ("resolve_property_entities", 0),
        ("merge_second_store", 0),
        ("rekey_store", 0),
        ("retract_monthly_file", 0),
        ("price_revision_history", 0),
        ("stream_correction_pairs", 0),
        ("stream_latest_sale_per_property", 0),
    ],
)
def test_row_count_on_empty_tables(spark, empty_folder, name, row_count):
    assert len(QUERIES[name](spark, empty_folder).collect()) == row_count
