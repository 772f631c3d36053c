"""Edge-case tests for data quality reports, using synthetic sales and hand-calculated results."""

import pytest

from deedbook.plans.identity.queries import divided_buildings
from deedbook.plans.quality import queries
from deedbook.plans.upkeep.queries import transaction_change_log
from tests.builders import line, make_monthly_rows, sale, write_tables
from tests.compare import assert_same_rows


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, *records: dict, **tables):
        return query(spark, write_tables(tmp_path, sale_records=records, **tables))

    return run_report


def test_profile_distinguishes_null_empty_and_blank_and_breaks_ties_by_code_point(
    report,
):
    streets = [None, "", "", " ", "b", "b", "É\N{HOUSE BUILDING}", "B", "B"]
    profile_df = report(
        queries.field_profile, *(sale(street=street) for street in streets)
    )
    assert_same_rows(
        profile_df.filter("field_name IN ('street', 'saon', 'price')").collect(),
        [
            ("street", 1, 2, 4, 2, "B", 2),
            ("saon", 0, 9, 0, 0, None, 0),
            ("price", 0, 0, 1, 6, "100000", 9),
        ],
    )


def test_field_rules_reject_values_just_outside_boundaries(report):
    valid = sale(price=1, date_tran="2000-02-29", postcode="EC1A 1BB", ptype='"O"')
    invalid = sale(price=0, date_tran="1900-02-29", postcode="b1 1aa", tran_uid=None)
    assert_same_rows(
        report(
            queries.field_rule_violations, valid, invalid, sale(price=None)
        ).collect(),
        [
            (2, "price", "0"),
            (2, "date_tran", "1900-02-29"),
            (2, "postcode", "b1 1aa"),
            (2, "tran_uid", ""),
            (3, "price", ""),
        ],
    )


def test_blank_address_part_is_not_missing_but_leading_space_empties_outcode(report):
    records = (
        sale(),
        sale(),
        sale(saon=" ", locality="L"),
        sale(postcode=" B1 1AA", saon="1"),
    )
    assert_same_rows(
        report(queries.missing_address_parts, *records).drop("district").collect(),
        [
            ("saon,locality", 2, 1, 0.5),
            ("", 1, 1, 0.25),
            ("locality,outcode", 1, 1, 0.25),
        ],
    )


def test_ambiguous_keys_ignore_postcode_changes_and_empty_values(report):
    consistent = sale(), sale(postcode="B1 9ZZ", town_city="")
    conflicting = sale(paon="8"), sale(paon="8", ptype="F")
    result = report(queries.ambiguous_keys, *consistent, *conflicting).collect()
    assert_same_rows(result, [("8,,ELM ROAD,,B1", 2, 1, 1, 2, 1)])


def test_canonical_spelling_is_most_frequent_with_lexicographic_tie_break(report):
    streets = ["Elm Rd", "Elm Rd", "ELM  RD.", "ELM  RD.", " ELM RD", "ÉLM RD"]
    result = report(
        queries.address_spelling_variants, *(sale(street=street) for street in streets)
    )
    assert_same_rows(
        result.collect(),
        [
            (f"7,,{street},,B1", "7,,ELM RD,,B1", count, 3, "7,,ELM  RD.,,B1")
            for street, count in (("Elm Rd", 2), ("ELM  RD.", 2), (" ELM RD", 1))
        ],
    )


def test_similar_addresses_require_same_paon_and_street_within_two_edits(report):
    streets = {"A": "ELM ROAD", "B": "ELM RAOD", "C": "ELM ROADS", "D": "OAK ROAD"}
    properties = [
        sale(property_id=pid, street=street) for pid, street in streets.items()
    ]
    properties.append(sale(property_id="E", street="ELM ROAM", paon="8"))
    result = report(queries.similar_address_pairs, stored_properties=properties)
    pairs = result.select("left_id", "right_id", "edit_distance").collect()
    assert_same_rows(pairs, [("A", "B", 2), ("A", "C", 1)])


def test_exact_duplicate_row_is_not_a_double_registration(report):
    double_registered = [sale(tran_uid=uid) for uid in ("b", "a", "b", "")]
    result = report(
        queries.double_registered_sales, *double_registered, *[sale(price=5)] * 2
    )
    rows = result.select("tran_uids", "row_count", "first_tran_uid").collect()
    assert_same_rows(rows, [(["a", "b"], 3, "b")])


def test_postcode_is_imputed_only_when_donor_records_agree_on_outcode(report):
    postcodes = {
        "7": ["", "B1 1AA", "B1 9ZZ"],
        "8": ["B", "B1 1AA", "B2 1AA"],
        "": ["", "B1 1AA"],
    }
    records = [
        sale(paon=paon, postcode=code) for paon in postcodes for code in postcodes[paon]
    ]
    assert_same_rows(
        report(queries.recover_missing_postcodes, *records).collect(),
        [
            (1, "", 2, 1, "B1 9ZZ", "7,,ELM ROAD,,B1"),
            (4, "B", 2, 2, None, None),
            (7, "", 0, 0, None, None),
        ],
    )


def test_drift_is_total_variation_distance(report):
    later_lines = [line(price=128, ptype=ptype) for ptype in "TTTD"]
    files = {1: [line(price=64), line(price=127, ptype="F")], 3: later_lines}
    result = report(queries.monthly_file_drift, monthly_lines=make_monthly_rows(files))
    assert_same_rows(
        result.filter("distance > 0").drop("file_month").collect(),
        [("price_band", 4, 2, 1.0, 4), ("ptype", 4, 2, 0.5, 1)],
    )


def test_same_day_building_and_unit_sales_are_classified_as_mixed(report):
    years = {"1": (2000, 2010), "2": (2010, 2000), "3": (2005, 2005)}
    records = [
        sale(paon=paon, saon=saon, date_tran=f"{year}-01-01")
        for paon in years
        for saon, year in zip(("", "FLAT 1"), years[paon])
    ]
    result = report(divided_buildings, *records, sale(paon="4")).select(
        "paon", "pattern"
    )
    assert_same_rows(
        result.collect(), [("1", "divided"), ("2", "joined"), ("3", "mixed")]
    )


def test_change_log_classifies_by_actual_change_not_record_status(report):
    records = [(1, "C"), (2, "A"), (2, "D"), (2, "D"), (3, "C")]
    result = report(
        transaction_change_log,
        monthly_lines=make_monthly_rows(
            {1: [line(price=p, record_stat=s) for p, s in records]}
        ),
        stored_transactions=[sale(price=1)],
    )
    assert_same_rows(
        result.drop("file_month", "tran_uid").collect(),
        [
            (1, "none", "", 1, 1),
            (2, "updated", "price", 1, 2),
            (3, "deleted", "", 2, None),
            (4, "none", "", None, None),
            (5, "inserted", "", None, 3),
        ],
    )
