"""Edge-case tests for market reports, using synthetic sales and hand-calculated results."""

from datetime import date

import pytest

from deedbook.plans.market import queries
from tests.builders import line, make_monthly_rows, sale, write_tables
from tests.compare import assert_same_rows


def sold(sale_date: str, price: int, property_id: str = "A", **fields) -> dict:
    return sale(date_tran=sale_date, price=price, property_id=property_id, **fields)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that writes sales and their property rows, then checks report columns."""

    def assert_report(
        query, sales: list[dict], columns: str, expected: list[tuple], **tables
    ) -> None:
        transactions = [
            row | {"tran_uid": f"T{n:02d}"} for n, row in enumerate(sales, start=1)
        ]
        properties = [row for row in sales if row["property_id"]]
        store_tables = {
            "stored_transactions": transactions,
            "stored_properties": properties,
        }
        result = query(spark, write_tables(tmp_path, **store_tables, **tables))
        assert_same_rows(result.select(columns.split()).collect(), expected)

    return assert_report


def test_monthly_trends_interpolate_median_and_use_only_live_sales(check):
    live_sales = [sold("2020-01-31", price) for price in (1, 10, 21, 100)]
    excluded = [
        sold("2020-01-01", 0),
        sold("2020-01-32", 5),
        sold("2020-01-01", 5, record_stat="D"),
    ]
    check(
        queries.monthly_price_trends,
        [*live_sales, *excluded, sold("2020-02-01", 7)],
        "sale_month sale_count total_price mean_price median_price min_price max_price",
        [
            (date(2020, 1, 1), 4, 132, 33.0, 15.5, 1, 100),
            (date(2020, 2, 1), 1, 7, 7.0, 7.0, 7, 7),
        ],
    )


def test_growth_rank_is_equal_for_ties_and_null_after_gap_year(check):
    first_sales = {
        "B1": ("2019", 100),
        "B2": ("2019", 100),
        "B3": ("2019", 160),
        "B4": ("2018", 1),
    }
    sales = [
        sold(f"{year}-06-01", price, outcode, postcode=f"{outcode} 1AA")
        for outcode, first_sale in first_sales.items()
        for year, price in (first_sale, ("2020", 200))
    ]
    ranked_rows = [("B1", 2.0, 1), ("B2", 2.0, 1), ("B3", 1.25, 3), ("B4", None, None)]
    first_year_rows = [(outcode, None, None) for outcode in first_sales]
    columns = "outcode growth_factor growth_rank"
    check(queries.annual_price_growth, sales, columns, ranked_rows + first_year_rows)


def test_new_build_premium_requires_new_and_established_sales_of_same_type(check):
    cases = [
        (300, "Y", "T"),
        (100, "N", "T"),
        (200, "N", "T"),
        (9, "y", "T"),
        (500, "Y", "F"),
    ]
    sales = [
        sold("2020-01-01", price, old_new=flag, ptype=ptype)
        for price, flag, ptype in cases
    ]
    columns = (
        "ptype new_count established_count new_median established_median premium_factor"
    )
    check(queries.new_build_premium, sales, columns, [("T", 1, 2, 300.0, 150.0, 2.0)])


def test_top_sales_break_ties_by_transaction_id_and_limit_to_ten(check):
    sales = [*[sold("2020-01-01", 5)] * 11, sold("2020-12-31", 6)]
    expected = [(1, "T12"), *((n + 1, f"T{n:02d}") for n in range(1, 10))]
    check(queries.top_sales_by_district, sales, "price_rank tran_uid", expected)


def test_price_at_exactly_five_times_median_is_not_an_outlier(check):
    sales = [sold("2020-01-01", price) for price in (19, 20, 100, 500, 501)]
    small_group = [sold("2021-01-01", price) for price in (1, 100, 100, 9_000)]
    expected = [(19, 5, 100.0, "low"), (501, 5, 100.0, "high")]
    columns = "price peer_count peer_median direction"
    check(queries.price_outliers, sales + small_group, columns, expected)


def test_bulk_purchase_requires_three_distinct_property_keys(check):
    records = [sale(saon=flat, price=900) for flat in "1231"] + [
        sale(saon=f) for f in "1212"
    ]
    columns = "price property_count row_count price_per_property"
    check(
        queries.bulk_purchases, [], columns, [(900, 3, 4, 300.0)], sale_records=records
    )


def test_rolling_window_excludes_sale_after_twelve_months(check):
    sales = [
        sold("2020-01-31", 10),
        sold("2020-02-01", 30),
        sold("2021-03-01", 5, None),
    ]
    expected = [(1, 1, 1, 10.0), (1, 2, 1, 20.0), *[(0, 2, 1, 20.0)] * 10]
    expected += [(0, 1, 1, 30.0), (0, 0, 0, None), (1, 1, 0, 5.0)]
    months = [date(2020 + n // 12, n % 12 + 1, 1) for n in range(15)]
    check(
        queries.rolling_market_activity,
        [row | {"district": ""} for row in sales],
        "sale_month sale_count sales_12m properties_12m mean_price_12m",
        [(month, *metrics) for month, metrics in zip(months, expected, strict=True)],
    )


def test_rollup_distinguishes_empty_name_from_subtotal(check):
    flat = sold("2020-01-01", 1, ptype="F", duration="L", county="K", district="")
    house = sold(
        "2020-01-01", 5, "B", old_new="Y", county="K", district="D", postcode="B2 1AA"
    )
    flat_totals = (2, 1, 2, 0, 2, 2)
    house_totals = (1, 1, 5, 1, 0, 0)
    totals = (3, 2, 7, 1, 2, 2)
    check(
        queries.regional_rollup,
        [flat, flat, house],
        """area_level county district outcode sale_count property_count total_price
        new_build_sales leasehold_sales flat_sales""",
        [
            ("country", None, None, None, *totals),
            ("county", "K", None, None, *totals),
            ("district", "K", "", None, *flat_totals),
            ("district", "K", "D", None, *house_totals),
            ("outcode", "K", "", "B1", *flat_totals),
            ("outcode", "K", "D", "B2", *house_totals),
        ],
    )


def test_registration_lag_uses_first_add_record(check):
    a, b, c = (line(tran_uid=uid, date_tran="2023-02-28") for uid in "abc")
    files = {1: [a], 4: [a, b, c, line(tran_uid="d", record_stat="C")]}
    check(
        queries.registration_lag,
        [],
        "lag_months sale_count known_so_far known_share",
        [(-1, 1, 1, 1 / 3), (2, 2, 3, 1.0)],
        monthly_lines=make_monthly_rows(files),
    )


def test_returns_are_annualised_only_when_held_at_least_365_days(check):
    prices_by_date = {"2021-01-01": 100, "2021-12-31": 200, "2022-12-31": 600}
    sales = [
        *(sold(day, price) for day, price in prices_by_date.items()),
        sold("2022-12-31", 300),
    ]
    check(
        queries.repeat_sale_pairs,
        sales,
        "previous_tran_uid days_held price_factor annual_factor",
        [
            ("T01", 364, 2.0, None),
            ("T02", 365, 3.0, 3 ** (365.25 / 365)),
            ("T03", 0, 0.5, None),
        ],
    )


def test_open_holding_periods_are_censored_at_latest_sale_date(check):
    events = [
        ("A", "2021-01-01"),
        ("A", "2021-12-31"),
        ("B", "2021-01-01"),
        ("B", "2022-01-01"),
    ]
    sales = [
        sold(day, 1, property_id) for property_id, day in (*events, ("C", "2020-06-01"))
    ]
    check(
        queries.holding_period_survival,
        sales,
        "years_held at_risk resold censored still_held",
        [(0, 5, 1, 2, 0.8), (1, 2, 1, 1, 0.4)],
    )


def test_comparables_are_other_properties_sold_1_to_365_days_earlier(check):
    sales = [
        sold("2021-01-01", 100, "A"),
        sold("2022-01-01", 200, "B"),
        sold("2022-01-01", 400, "A"),
        sold("2022-01-02", 900, "C"),
    ]
    check(
        queries.comparable_sales_valuation,
        sales,
        "price comparable_count estimated_price price_to_estimate",
        [
            (100, 0, None, None),
            (200, 1, 100.0, 2.0),
            (400, 0, None, None),
            (900, 2, 300.0, 3.0),
        ],
    )


def test_indexed_values_use_median_including_sales_without_property_id(check):
    sales = [sold("2010-01-01", 100), sold("2010-05-01", 300, "B")]
    sales += [sold("2020-01-01", 500, "B"), sold("2020-01-01", 700, None)]
    check(
        queries.indexed_property_values,
        [row | {"county": ""} for row in sales],
        "property_id last_price value_year estimated_value",
        [("A", 100, 2020, 300.0), ("B", 500, 2020, 500.0)],
    )


def test_mix_adjusted_index_ignores_mix_shift_and_chains_across_gap_years(check):
    by_year = {
        2010: [("F", 100), ("F", 100), ("D", 400)],
        2013: [("F", 150), ("D", 600), ("D", 600), ("T", 7)],
        2014: [("O", 1)],
    }
    check(
        queries.mix_adjusted_index,
        [
            sold(f"{year}-01-01", price, ptype=ptype)
            for year in by_year
            for ptype, price in by_year[year]
        ],
        "sale_year shared_strata link_factor price_index",
        [(2010, 0, 1.0, 100.0), (2013, 2, 1.5, 150.0), (2014, 0, 1.0, 150.0)],
    )


def test_revision_history_includes_only_files_that_change_a_metric(check):
    files = {
        1: [line(tran_uid="late", price=1), line(tran_uid="late", price=40)],
        2: [line(tran_uid="T01", price=20), line(tran_uid="T02", price=10)],
        3: [line(tran_uid=uid, record_stat="D") for uid in ("T01", "T02", "late")],
    }
    check(
        queries.price_revision_history,
        [sold("2020-01-15", 10), sold("2020-01-16", 20)],
        "file_month sale_count total_price median_price previous_count previous_median",
        [
            (date(2023, 1, 1), 3, 70, 20.0, 2, 15.0),
            (date(2023, 3, 1), 0, 0, None, 3, 20.0),
        ],
        monthly_lines=make_monthly_rows(files),
    )
