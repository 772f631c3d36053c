"""Tests for line parsing, field extraction and derived values. Malformed lines are synthetic."""

import re
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from deedbook import schema
from deedbook.functions import keys
from deedbook.functions.csv_fields import to_quoted_line
from deedbook.functions.dates import sale_date
from deedbook.functions.prices import total
from deedbook.operators.cleaning import Region, clean_and_key
from deedbook.operators.parsing import (
    filter_accepted,
    parse_lines,
    parse_region,
    filter_rejected,
    find_unparseable_lines,
)
from deedbook.sources.documents import parse_envelopes, parse_mixed
from deedbook.sources.tables import read_table
from tests.builders import frame, line, lines, quoted, sale
from tests.compare import get_query_plan, collect_sorted_rows


def collect_in_line_order(df, column):
    return [row[column] for row in df.orderBy("seq").collect()]


def evaluate_expression(spark, expression, values):
    df = frame(spark, [(value,) for value in values], "value STRING")
    return dict(df.select("value", expression).collect())


def test_each_line_is_accepted_or_gets_first_rejection_reason(spark):
    reasons = {
        line(): None,
        line() + "   ": None,
        line().replace('"', ""): None,
        line(paon="7\\", saon='THE "TOP", FLAT'): None,
        line(paon='"", ' * 200_000): None,
        line(price=" -12 "): None,
        "": "blank",
        "   ": "blank",
        "\t": "malformed",
        line()[:-1]: "malformed",
        line()[:-4]: "malformed",
        line() + ',"A"': "malformed",
        line() + "\n": "malformed",
        " " + line(): "malformed",
        line().replace('"ELM ROAD"', 'ELM "ROAD"'): "malformed",
        line(price="12.5"): "bad_price",
        line(price=""): "bad_price",
        line(price="1" * 19): "bad_price",
    }
    assert collect_in_line_order(parse_lines(lines(spark, *reasons)), "reason") == list(
        reasons.values()
    )


_FIELD_STRATEGY = st.text(alphabet='",\\ \ta#\0\N{HOUSE BUILDING}', max_size=4)
_RECORD_STRATEGY = st.lists(
    st.tuples(_FIELD_STRATEGY, st.booleans()), min_size=16, max_size=16
)


def written(text: str, prefer_unquoted: bool) -> str:
    return text if prefer_unquoted and not {",", '"'} & set(text) else quoted(text)


def test_commas_and_quotes_next_to_delimiters_do_not_shift_fields(spark):
    rows = [
        [*["x"] * pos, left, right, *["x"] * (14 - pos)]
        for pos in range(15)
        for left, right in product(["", ",", ",,", '"', '","', " "], repeat=2)
    ]
    rows = [[row[0], "12", *row[2:]] for row in rows]
    raw_lines = [
        ",".join(written(text, pos < num_unquoted) for pos, text in enumerate(row))
        + " "
        for num_unquoted in (0, 3)
        for row in rows
    ]
    parsed_df = (
        parse_lines(lines(spark, *raw_lines)).orderBy("seq").select(*schema.SALE_FIELDS)
    )
    assert [list(map(str, row)) for row in parsed_df.collect()] == rows * 2


def test_unparseable_lines_match_parser_rejects(spark, awkward_folder):
    monthly_df = read_table(spark, awkward_folder, "monthly_lines")
    assert (
        collect_sorted_rows(find_unparseable_lines(monthly_df))
        == collect_sorted_rows(filter_rejected(parse_lines(monthly_df)))
        != []
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(_RECORD_STRATEGY, min_size=5, max_size=12))
def test_fields_round_trip_through_export_with_mixed_quoting(spark, rows):
    rows = [[row[0], ("12", row[1][1]), *row[2:]] for row in rows]
    raw_lines = [",".join(written(*field) for field in row) for row in rows]
    exported_df = parse_lines(lines(spark, *raw_lines)).select(
        "seq", to_quoted_line().alias("raw_line")
    )
    reparsed = (
        parse_lines(exported_df).orderBy("seq").select(*schema.SALE_FIELDS).collect()
    )
    assert [list(map(str, row)) for row in reparsed] == [
        [text for text, _ in row] for row in rows
    ]


def test_parser_codegen_stays_below_jit_method_size_limit(spark, awkward_folder):
    monthly_df = read_table(spark, awkward_folder, "monthly_lines")
    sales_df = filter_accepted(
        parse_region(monthly_df, Region("WEST MIDLANDS", "BIRMINGHAM"))
    )
    method_sizes = re.findall(
        "maxMethodCodeSize:([0-9]+)", get_query_plan(sales_df, "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_bad_price_is_reported_only_within_region(spark):
    lines_df = lines(
        spark,
        line(price="x"),
        line(price="x", district="COVENTRY"),
        line(district="COVENTRY")[:-1],
        line(district='"BIRMINGHAM"'),
        line(district="Birmingham"),
    )
    parsed_df = parse_region(lines_df, Region(district="BIRMINGHAM"))
    assert dict(collect_sorted_rows(parsed_df, "seq", "reason")) == {
        1: "bad_price",
        3: "malformed",
        4: None,
    }


def test_property_key_preserves_empty_parts_case_and_spaces(spark):
    expected = {
        "MILL COURT 3,,ELM ROAD,,B1": sale(paon='"MILL COURT, 3"'),
        ",7,ELM ROAD,,B1": sale(paon=None, saon="7"),
        "7,,Elm  Road,,B12LJ": sale(street="Elm  Road", postcode="B12LJ"),
        "7,,ELM ROAD,,": sale(postcode=" B1 1AA"),
        '"7",,ELM ROAD,,': sale(paon=',"7",', postcode=None),
    }
    keyed_df = clean_and_key(frame(spark, expected.values(), schema.SALES_SCHEMA))
    assert collect_in_line_order(keyed_df, "property_key") == list(expected)


def test_sale_date_accepts_only_valid_dates_from_1900_to_2099(spark):
    expected = {
        "2020-02-29 00:00": date(2020, 2, 29),
        "1900-01-01": date(1900, 1, 1),
        "2099-12-31x": date(2099, 12, 31),
        **dict.fromkeys(
            ["1900-02-29", "1899-12-31", "2100-01-01", "2020-1-1", " 2020-01-01", ""]
        ),
    }
    assert evaluate_expression(spark, sale_date("value"), expected) == expected


def test_property_ids_are_padded_without_truncation_and_split_on_last_hyphen(spark):
    formatted_id = keys.format_property_id(lit("B1"), col("value").cast("bigint"))
    assert evaluate_expression(spark, formatted_id, ["7", "10000"]) == {
        "7": "B1-0007",
        "10000": "B1-10000",
    }
    expected = {
        "B-1-0002": ("B-1", 2),
        "-0001": ("", 1),
        **dict.fromkeys(["0001", "B1-", "B1-7\n", "B1-" + "1" * 19], (None, None)),
    }
    id_parts = struct(keys.extract_id_prefix("value"), keys.id_number("value"))
    assert evaluate_expression(spark, id_parts, expected) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_total_never_overflows_silently(spark, settings, ansi):
    max_price = 10**18 - 1
    with settings({"spark.sql.ansi.enabled": ansi}):
        in_range_df = frame(
            spark, [(max_price,)] * 20 + [(-max_price,)] * 19, "price BIGINT"
        )
        assert in_range_df.agg(total()).first()[0] == max_price
        with pytest.raises(Exception, match="does not fit 64 bits"):
            frame(spark, [(max_price,)] * 10, "price BIGINT").agg(total()).first()


def test_envelopes_require_valid_json_five_key_parts_and_integer_price(spark):
    valid_json = '{"key": "7,,ELM ROAD,,B1", "value": {"Price": 5}}'
    reasons = {
        valid_json: None,
        "": "blank",
        valid_json[:-1]: "malformed",
        valid_json + valid_json: "malformed",
        valid_json + "}": "malformed",
        valid_json.replace('"', "'"): "malformed",
        "{}": "bad_key",
        valid_json.replace(",B1", ",,B1"): "bad_key",
        valid_json.replace("5", '"5"'): "bad_price",
        valid_json.replace("5", "5.0"): "bad_price",
        valid_json.replace("5", str(2**63)): "bad_price",
    }
    parsed_df = parse_envelopes(lines(spark, *reasons))
    assert collect_in_line_order(parsed_df, "reason") == list(reasons.values())


def test_documents_are_classified_by_fields_present(spark):
    kinds = {
        '{"Tran_uid": "", "PAON": "7", "Price": "dear"}': "transaction",
        '{"Tran_uid": null, "PAON": ""}': "property",
        '{"tran_uid": "x", "paon": "7"}': None,
        '{"Tran_uid": "x", "PAON": ': None,
    }
    assert collect_in_line_order(parse_mixed(lines(spark, *kinds)), "kind") == list(
        kinds.values()
    )
