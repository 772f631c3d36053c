"""Tests for store rekeying, retraction and merging, using synthetic sales."""

import json
from datetime import date

import pytest

from deedbook.plans.loading import jobs
from deedbook.plans.loading.second_store import merge_store
from deedbook.plans.upkeep import rekeying, retraction
from deedbook.sources.store import PropertyStore
from tests.builders import line, lines, monthly_lines
from tests.compare import collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return PropertyStore(spark, tmp_path)


def ids(store) -> dict:
    return dict(collect_sorted_rows(store.transactions(), "tran_uid", "property_id"))


def test_rekeyed_store_matches_new_sales_by_normalised_address(spark, store):
    history_df = lines(
        spark,
        line(tran_uid="a", saon="FLAT 1"),
        line(tran_uid="b", saon="Apartment  1", street="Elm Rd."),
        line(tran_uid="c", saon="FLAT 1", postcode="b11aa"),
    )
    jobs.load_history(store, "history", history_df)
    for _ in range(2):
        rekeying.rekey(store)
        retired_ids = dict(collect_sorted_rows(store.read("retired_ids")))
        assert retired_ids == {"B1-0001": "B1-0002", "b11aa-0001": "B1-0002"}
    updates = line(tran_uid="d", saon="flat 1", postcode="B11AB"), line(
        tran_uid="e", street="oak st"
    )
    jobs.update_store(store, "month", lines(spark, *updates))
    assert ids(store) == dict.fromkeys("abcd", "B1-0002") | {"e": "B1-0003"}
    assert collect_sorted_rows(store.properties(), "street") == [
        ("ELM ROAD",),
        ("OAK STREET",),
    ]


def test_retraction_preserves_ids_and_reassigns_property_to_next_file(spark, store):
    files = {
        1: [line(tran_uid="before")],
        2: [line(), line(paon="8", town_city="FAULTY"), line(paon="9")],
        3: [
            line(tran_uid="heir", paon="8", town_city=town)
            for town in ("EARLIER", "LAST")
        ],
        4: [line(tran_uid="later", paon="8")],
    }
    jobs.apply_monthly_updates(store, monthly_lines(spark, files))
    for _ in range(2):
        retraction.retract_month(store, date(2023, 2, 1))
    jobs.update_store(store, "after", lines(spark, line(tran_uid="after", paon="10")))
    inherited_ids = dict.fromkeys(["heir", "later"], "B1-0002")
    assert ids(store) == {"before": "B1-0001", **inherited_ids, "after": "B1-0004"}
    towns = dict(collect_sorted_rows(store.properties(), "property_id", "town_city"))
    assert towns == {
        "B1-0001": "BIRMINGHAM",
        "B1-0002": "LAST",
        "B1-0004": "BIRMINGHAM",
    }
    retracted = collect_sorted_rows(
        store.read("retracted_properties"), "property_id", "outcome"
    )
    assert retracted == [("B1-0002", "inherited"), ("B1-0003", "removed")]
    assert store.read("retracted_transactions").count() == 3


def test_merge_store_matches_by_property_key_and_is_idempotent(spark, store):
    def make_property(property_id: str, paon: str) -> dict:
        return {
            "PropertyID": property_id,
            "PAON": paon,
            "Street": "ELM ROAD",
            "Postcode": "B1 1AA",
        }

    def make_sale(uid: str, property_id: str, price: object = 1) -> dict:
        return {"Tran_uid": uid, "PropertyID": property_id, "Price": price}

    jobs.load_history(store, "history", lines(spark, line(tran_uid="ours")))
    documents = [
        make_property("B1-0001", "99"),
        make_property("B1-0001", "8"),
        *[make_property("B1-0002", "7")] * 2,
    ]
    documents += [
        make_sale("a", "B1-0001"),
        make_sale("b", "B1-0002"),
        make_sale("ours", "B1-0001"),
    ]
    documents += [make_sale("c", "B9-0009"), make_sale("d", "B1-0001", "1")]
    for batch_name in ("first", "second"):
        merge_store(store, batch_name, lines(spark, *map(json.dumps, documents)))
        assert store.transactions().count() == 3
        assert ids(store) == {"ours": "B1-0001", "a": "B1-0002", "b": "B1-0001"}
        assert (
            collect_sorted_rows(store.counters()) == [("B1", 2)]
            and store.properties().count() == 2
        )
    reasons = collect_sorted_rows(store.read("quarantine", "first"), "seq", "reason")
    assert reasons == [(1, "displaced"), (8, "orphan"), (9, "bad_price")]
