"""Compare the fitted price indices with a dense least-squares fit on individual sales."""

import numpy as np
import pandas as pd
import pytest

from deedbook.plans.market import queries
from tests.builders import sale, write_tables
from tests.compare import assert_same_rows, query_shared_table


@pytest.fixture(params=["awkward_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_location_year_and_type_effects_match_least_squares(spark, folder):
    group_cols = ["outcode", "sale_year", "ptype"]
    sales = query_shared_table(folder, "live_sales").query("outcode.str.len() >= 2")
    design_matrix = pd.get_dummies(sales[group_cols].astype(str), dtype=float)
    observed = np.log(sales.price)
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, observed, rcond=None)[0]
    groups = sales.assign(observed=observed, fitted=fitted).groupby(group_cols)
    assert_same_rows(
        queries.location_time_price_effects(spark, folder).collect(),
        [
            (
                outcode,
                int(year),
                ptype,
                len(group),
                *np.exp(group[["observed", "fitted"]].mean()),
            )
            for (outcode, year, ptype), group in groups
        ],
    )


def compute_brute_force_index(pairs: pd.DataFrame) -> list[tuple]:
    years = sorted({*pairs.bought, *pairs.sale_year})
    design_matrix = np.array(
        [(pairs.sale_year == y) * 1.0 - (pairs.bought == y) for y in years]
    ).T
    log_levels = [0, *np.linalg.lstsq(design_matrix[:, 1:], pairs.gain, rcond=None)[0]]
    connected_years = {years[0]}
    for _ in years:
        connected_pairs = pairs[
            pairs.bought.isin(connected_years) | pairs.sale_year.isin(connected_years)
        ]
        connected_years |= {*connected_pairs.bought, *connected_pairs.sale_year}
    return [
        (
            int(year),
            int(count),
            float(100 * np.exp(log_level)) if year in connected_years else None,
        )
        for year, count, log_level in zip(
            years, np.abs(design_matrix).sum(axis=0), log_levels
        )
    ]


def test_repeat_sales_index_matches_least_squares(spark, folder):
    sales = query_shared_table(folder, "live_sales").sort_values(
        ["sale_date", "doc_id"]
    )
    previous_sales = sales.groupby("property_id")[["sale_year", "price"]].shift()
    pairs = sales.assign(
        bought=previous_sales.sale_year, gain=np.log(sales.price / previous_sales.price)
    )
    pairs_by_county = pairs.query("bought < sale_year").groupby("county")
    assert_same_rows(
        queries.repeat_sales_index(spark, folder).collect(),
        [
            (county, *row)
            for county, group in pairs_by_county
            for row in compute_brute_force_index(group)
        ],
    )


def test_index_is_null_for_years_disconnected_from_base_year(spark, tmp_path):
    history = [("A", 2000, 100), ("A", 2003, 150), ("B", 2001, 100), ("B", 2002, 300)]
    transactions = [
        sale(
            property_id=property_id,
            tran_uid=str(year),
            date_tran=f"{year}-06-01",
            price=price,
        )
        for property_id, year, price in history
    ]
    folder = write_tables(tmp_path, stored_transactions=transactions)
    index_df = queries.repeat_sales_index(spark, folder)
    assert_same_rows(
        index_df.select("sale_year", "price_index").collect(),
        [(2000, 100.0), (2001, None), (2002, None), (2003, 150.0)],
    )
