"""Tests for entity resolution of sales into dwellings. All addresses and reviews are synthetic."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from deedbook import schema
from deedbook.models import entities
from deedbook.operators import sizing
from deedbook.operators.cleaning import clean_and_key
from deedbook.sources import scratch
from tests.builders import frame, sale
from tests.compare import collect_sorted_rows

REVIEW_ROWS = [(1, 1, 2, date(2023, 1, 1), True), (2, 1, 3, date(2023, 1, 1), False)]


def collect_resolved_entities(
    spark, sales: list[dict], min_precision: float = 0.7
) -> list[tuple]:
    keyed_df = clean_and_key(frame(spark, sales, schema.SALES_SCHEMA))
    resolved_df = entities.resolve_entities(
        keyed_df, frame(spark, REVIEW_ROWS, schema.REVIEWS_SCHEMA), min_precision
    )
    return collect_sorted_rows(resolved_df, "seq", "entity_seq", "entity_sales")


def resolve_entities_brute_force(sales: list[dict], rules: list[int]) -> list[tuple]:
    def field_matches(left: dict, right: dict, field: str) -> bool:
        name = field.rstrip("?")
        return left[name] == right[name] and (left[name] != "" or name != field)

    match_rules = [entities.MATCH_RULES[rule].split() for rule in rules]
    match_rules.append([f"{name}?" for name in schema.ADDRESS_FIELDS])
    rows = [row | {"outcode": row["postcode"].partition(" ")[0]} for row in sales]
    entity_by_seq = {row["seq"]: row["seq"] for row in rows}
    for left, right in combinations(rows, 2):
        low, high = sorted((entity_by_seq[left["seq"]], entity_by_seq[right["seq"]]))
        if low != high and any(
            all(field_matches(left, right, f) for f in rule) for rule in match_rules
        ):
            entity_by_seq = {
                seq: low if entity == high else entity
                for seq, entity in entity_by_seq.items()
            }
    entity_sizes = Counter(entity_by_seq[row["seq"]] for row in rows)
    return sorted(
        (row["seq"], entity_by_seq[row["seq"]], entity_sizes[entity_by_seq[row["seq"]]])
        for row in rows
    )


def generate_varied_sales() -> list[dict]:
    """Generate sales with missing address fields, one hot address and some duplicate rows."""
    rng = random.Random(1)
    field_values = {
        "paon": ["", *map(str, range(1, 12))],
        "saon": ["", "FLAT 1"],
        "street": ["", "ELM ROAD", "OAK LANE"],
        "locality": ["", "OLD TOWN"],
        "town_city": ["", "ASHBY", "BOURNE"],
        "postcode": ["", "B1 1AA", "B1 2BB", "B2 1AA"],
    }
    random_sales = [
        sale(**{name: rng.choice(values) for name, values in field_values.items()})
        for _ in range(200)
    ]
    rows = random_sales + random_sales[:50] + [sale()] * 400
    rng.shuffle(rows)
    rows = [row | {"seq": seq} for seq, row in enumerate(rows, start=1)]
    return rows + rows[:20]


@pytest.mark.parametrize("rules", [[], [0, 1, 2, 7]])
def test_entities_match_brute_force_pairwise_comparison(spark, monkeypatch, rules):
    monkeypatch.setattr(entities, "choose_rules", lambda *_: rules)
    assert sorted(
        collect_resolved_entities(spark, generate_varied_sales())
    ) == resolve_entities_brute_force(generate_varied_sales(), rules)


def test_split_hot_block_resolves_to_one_entity(spark, monkeypatch, as_if_large):
    rules = [0, 1, 2, 3, 4]
    monkeypatch.setattr(entities, "choose_rules", lambda *_: rules)
    assert sorted(
        collect_resolved_entities(spark, generate_varied_sales())
    ) == resolve_entities_brute_force(generate_varied_sales(), rules)


def test_intermediate_tables_exclude_unreviewed_addresses(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    sales = [sale(), sale(street="ELM RD"), sale(paon="8")]
    sales += [sale(street="QUIET LANE"), sale(street="QUIET LN")]
    with settings({sizing.MIN_BYTES_SETTING: 0}):
        resolved = collect_resolved_entities(spark, sales, min_precision=0.6)
    assert resolved == [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 2), (5, 4, 2)]
    scratch_contents = str(
        [pq.read_table(path).to_pylist() for path in tmp_path.rglob("*.parquet")]
    )
    assert "ELM ROAD" in scratch_contents and "QUIET" not in scratch_contents
