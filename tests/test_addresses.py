"""Tests for address standardisation, using synthetic addresses with deliberate errors."""

from deedbook import schema
from deedbook.operators.cleaning import clean_and_key
from deedbook.plans.quality import queries
from deedbook.plans.quality.mending import standardise_sale_addresses
from tests.builders import frame, sale, read_table_rows
from tests.compare import collect_sorted_rows


def collect_standardised_sales(spark, sales):
    return (
        standardise_sale_addresses(
            clean_and_key(frame(spark, sales, schema.SALES_SCHEMA))
        )
        .orderBy("seq")
        .collect()
    )


def test_address_variants_share_key_and_distinct_addresses_do_not(spark, as_if_large):
    base_sale = sale(
        paon="CAFE HOUSE 12A", saon="FLAT 3", street="ST MARYS ROAD", locality="HILL"
    )
    variants = [
        {"street": "St. Mary's\xa0 Rd."},
        {"street": "ST MRAYS ROAD"},
        {"street": None, "locality": ""},
        {"saon": "Apt. No. 3"},
        {"paon": "CAF\N{LATIN CAPITAL LETTER E WITH ACUTE} HOUSE, 12 a"},
        {"paon": "CAFE\N{COMBINING ACUTE ACCENT} HOUSE 12A\\"},
        {"postcode": " b11aa"},
        {"postcode": "B 1AA"},
        {"postcode": None},
        *[{}] * 6,
    ]
    distinct_addresses = {
        "CAFE HOUSE 12A,FLAT 4,ST MARYS ROAD,HILL,B1": {"saon": "FLAT 4"},
        "CAFE HOUSE 12A,,ST MARYS ROAD,HILL,B1": {"saon": ""},
        "CAFE HOUSE 12A,FLAT 3,HIGH STREET,HILL,B1": {"street": "HIGH ST"},
        "CAFE HOUSE 12A,FLAT 3,ST MARYS ROAD 2,HILL,B1": {"street": "ST MARYS ROAD 2"},
        "CAFE HOUSE 12A,FLAT 3,ST MARYS ROAD,HILL,": {
            "postcode": "",
            "town_city": "LEEDS",
        },
        ",,,,": dict.fromkeys(schema.ADDRESS_FIELDS),
    }
    rows = collect_standardised_sales(
        spark,
        [
            sale(**base_sale | overrides)
            for overrides in [*variants, *distinct_addresses.values()]
        ],
    )
    canonical_key = "CAFE HOUSE 12A,FLAT 3,ST MARYS ROAD,HILL,B1"
    assert [row.property_key for row in rows] == [canonical_key] * len(variants) + list(
        distinct_addresses
    )
    assert [row.changed_fields for row in rows[1:4]] == [
        "street",
        "street,locality",
        "saon",
    ]


def test_returns_exactly_one_row_per_sale(spark, awkward_folder):
    output_rows = collect_sorted_rows(
        queries.standardise_addresses(spark, awkward_folder)
    )
    input_rows = read_table_rows(awkward_folder, "sale_records")
    assert sorted(row[0] for row in output_rows) == sorted(
        row["seq"] for row in input_rows
    )
    assert all(None not in row for row in output_rows)


def test_standardised_keys_improve_match_rate_on_labelled_pairs(spark, sample_folder):
    sales_by_seq = {
        row.seq: row
        for row in queries.standardise_addresses(spark, sample_folder).collect()
    }
    pairs = read_table_rows(sample_folder, "reviewed_pairs")

    def compute_match_rate(key_column: str, label: bool) -> float:
        pairs_with_label = [pair for pair in pairs if pair["same_property"] is label]
        matches = [
            sales_by_seq[p["left_seq"]][key_column]
            == sales_by_seq[p["right_seq"]][key_column]
            for p in pairs_with_label
        ]
        return sum(matches) / len(matches)

    assert (
        compute_match_rate("property_key", True)
        > compute_match_rate("original_key", True) + 0.2
    )
    assert compute_match_rate("property_key", False) < 0.05
