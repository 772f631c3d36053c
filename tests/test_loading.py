"""Tests for loads and updates on a synthetic history with hand-computed expected IDs."""

import pytest

from deedbook import schema
from deedbook.operators.cleaning import Region
from deedbook.plans.loading import jobs, readmission
from deedbook.plans.loading.rules import (
    AddressSource,
    LoadRules,
    LookupScope,
    NumberingStart,
)
from deedbook.plans.upkeep.audits import find_integrity_violations
from deedbook.sources.batches import Batch, TableSet, UnfinishedBatchError
from deedbook.sources.store import PropertyStore
from deedbook.sources.tables import read_table
from tests.builders import frame, line, lines, sale
from tests.compare import collect_sorted_rows

CITY_REGION = Region(district="BIRMINGHAM")
FLAT = {"paon": "MILL COURT, 3", "saon": "FLAT 1", "street": "CANAL STREET"}
HISTORY_LINES = (
    line(**FLAT, tran_uid="H1", date_tran="2019-05-01 00:00"),
    line(**FLAT, tran_uid="H2", date_tran="2015-03-02 00:00", postcode="B1 1AB"),
    line(tran_uid="H3", postcode="B1 2CD"),
    line(tran_uid="H4", postcode="B2 4EF"),
    line(tran_uid="H5", postcode="", paon="PLOT 9"),
    line(tran_uid="H6", postcode="CV1 5GH", district="COVENTRY"),
)
MONTHLY_UPDATE_LINES = (
    line(tran_uid="M1", postcode="B2 4EF"),
    line(tran_uid="M2", postcode="B1 9ZZ"),
    line(**FLAT | {"saon": "FLAT 2"}, tran_uid="M3", postcode="B1 1AB"),
    line(**FLAT | {"saon": "FLAT 2"}, tran_uid="M4", postcode="B1 1AB"),
    line(tran_uid="M5", postcode="B3 1JK"),
    line(tran_uid="M6", postcode="", paon="PLOT 9"),
    line(tran_uid="H4", postcode="B2 4EF", record_stat="C"),
)
EXPECTED_IDS_AFTER_LOAD = {
    "H1": "B1-0001",
    "H2": "B1-0001",
    "H3": "B1-0002",
    "H4": "B2-0001",
}
EXPECTED_IDS_AFTER_UPDATE = {
    "M1": "B2-0001",
    "M2": "B1-0002",
    "M3": "B1-0003",
    "M4": "B1-0003",
    "M5": "B3-0001",
    "H4": "B2-0001",
}


def get_property_ids_by_transaction(store, batch):
    return dict(
        collect_sorted_rows(
            store.read("transactions", batch), "tran_uid", "property_id"
        )
    )


@pytest.fixture
def store(spark, tmp_path):
    return PropertyStore(spark, tmp_path / "store")


@pytest.fixture
def loaded(spark, store):
    jobs.load_history(
        store, "history", lines(spark, *HISTORY_LINES), LoadRules(CITY_REGION)
    )
    return store


def test_load_and_update_by_key_assign_expected_ids(spark, loaded):
    assert get_property_ids_by_transaction(loaded, "history") == EXPECTED_IDS_AFTER_LOAD
    quarantined = collect_sorted_rows(loaded.read("quarantine"), "reason", "raw_line")
    assert quarantined == [("short_outcode", HISTORY_LINES[4])]

    jobs.update_store(
        loaded, "month", lines(spark, *MONTHLY_UPDATE_LINES), LoadRules(CITY_REGION)
    )
    assert get_property_ids_by_transaction(loaded, "month") == EXPECTED_IDS_AFTER_UPDATE
    assert collect_sorted_rows(loaded.counters()) == [("B1", 3), ("B2", 1), ("B3", 1)]
    postcodes = dict(
        collect_sorted_rows(loaded.properties(), "property_id", "postcode")
    )
    assert (postcodes["B1-0001"], postcodes["B1-0002"]) == ("B1 1AB", "B1 2CD")
    ordered_rows = loaded.transactions().orderBy("doc_id").collect()
    assert [row.tran_uid for row in ordered_rows] == [
        *EXPECTED_IDS_AFTER_LOAD,
        *EXPECTED_IDS_AFTER_UPDATE,
    ]


def test_county_load_can_keep_missing_postcodes_and_use_latest_address(spark, store):
    rules = LoadRules(
        Region(county="WEST MIDLANDS"),
        address_from=AddressSource.NEWEST_SALE,
        min_outcode_length=0,
    )
    jobs.load_history(store, "history", lines(spark, *HISTORY_LINES), rules)
    assert get_property_ids_by_transaction(
        store, "history"
    ) == EXPECTED_IDS_AFTER_LOAD | {"H5": "-0001", "H6": "CV1-0001"}
    assert (
        dict(collect_sorted_rows(store.properties(), "property_id", "postcode"))[
            "B1-0001"
        ]
        == "B1 1AA"
    )


def test_staged_postcode_lookup_misses_property_with_changed_postcode(
    spark, loaded, tmp_path
):
    rules = LoadRules(CITY_REGION, LookupScope.POSTCODE)
    jobs.stage_batch(
        TableSet(spark, tmp_path / "staging"),
        "month",
        lines(spark, *MONTHLY_UPDATE_LINES),
        rules,
    )
    jobs.apply_staged(loaded, "month", TableSet(spark, tmp_path / "staging"), rules)
    assert get_property_ids_by_transaction(
        loaded, "month"
    ) == EXPECTED_IDS_AFTER_UPDATE | {"M2": "B1-0003", "M3": "B1-0004", "M4": "B1-0004"}


def test_update_is_atomic_and_retryable_after_write_failure(spark, loaded, monkeypatch):
    original_write = Batch._write
    update_df = lines(spark, *MONTHLY_UPDATE_LINES)
    for failing_table in ("properties", "transactions", "counters"):

        def write_or_fail(batch, df, part):
            if part.path.endswith(failing_table):
                raise OSError("connection lost")
            original_write(batch, df, part)

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(Batch, "_write", write_or_fail)
            jobs.update_store(loaded, "month", update_df)
        assert (loaded.properties().count(), loaded.transactions().count()) == (3, 4)

    with pytest.raises(UnfinishedBatchError):
        jobs.update_store(loaded, "next-month", update_df)
    for _ in range(2):
        jobs.update_store(loaded, "month", update_df)
        assert (
            get_property_ids_by_transaction(loaded, "month")
            == EXPECTED_IDS_AFTER_UPDATE
        )
        assert (loaded.properties().count(), loaded.transactions().count()) == (5, 10)


def test_strict_load_commits_nothing_from_malformed_file(spark, store):
    rules = LoadRules(CITY_REGION, strict=True)
    with pytest.raises(jobs.RejectedLinesError, match=r"line 2 \(bad_price\)"):
        jobs.load_history(
            store, "history", lines(spark, line(), line(price="1.5"), ""), rules
        )
    assert (store.last_commit().batches, store.unfinished_batch()) == ([], None)

    invalid_outside_region_df = lines(spark, line(), line(price="", district="HULL"))
    jobs.load_history(store, "history", invalid_outside_region_df, rules)
    assert store.transactions().count() == 1


@pytest.mark.parametrize(
    ("number_after", "new_id"),
    [(NumberingStart.HIGH_MARK, "B1-10001"), (NumberingStart.COUNTER, "B1-0006")],
)
def test_id_suffixes_are_compared_numerically(spark, store, number_after, new_id):
    duplicate_properties = [sale(property_id="B1-10000"), sale(property_id="B1-9999")]
    store.start_from(
        frame(spark, duplicate_properties, schema.PROPERTIES_SCHEMA),
        frame(spark, [], schema.TRANSACTIONS_SCHEMA),
        frame(spark, [("B1", 5), ("ZZ9", 2)], schema.COUNTERS_SCHEMA),
    )
    update_df = lines(spark, line(tran_uid="known"), line(tran_uid="new", paon="8"))
    jobs.update_store(store, "month", update_df, LoadRules(number_after=number_after))
    assert collect_sorted_rows(store.transactions(), "tran_uid", "property_id") == [
        ("known", "B1-10000"),
        ("new", new_id),
    ]
    assert ("ZZ9", 2) in collect_sorted_rows(store.counters())


def test_seq_supports_full_bigint_range(spark, store):
    boundary_rows = [
        (2**63 - 1, line(tran_uid="last", paon="8")),
        (-(2**63), line(tran_uid="first")),
    ]
    jobs.load_history(
        store, "history", frame(spark, boundary_rows, schema.LINES_SCHEMA)
    )
    assert get_property_ids_by_transaction(store, "history") == {
        "first": "B1-0001",
        "last": "B1-0002",
    }


def test_sparse_seq_values_get_consecutive_doc_ids(spark, store, settings):
    sparse_df = frame(
        spark, [(n << 56, line()) for n in range(20)], schema.LINES_SCHEMA
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        jobs.load_history(store, "history", sparse_df)
    stored_rows = store.transactions().orderBy("seq").collect()
    assert [row.doc_id for row in stored_rows] == list(range(1, 21))


def test_backfill_is_idempotent(spark, loaded):
    for batch, expected in (("first", {"H6": "CV1-0001"}), ("second", {})):
        jobs.backfill(loaded, batch, lines(spark, *HISTORY_LINES))
        assert get_property_ids_by_transaction(loaded, batch) == expected


def test_sale_without_postcode_is_readmitted_once_address_is_unambiguous(
    spark, loaded, tmp_path
):
    staging = TableSet(spark, tmp_path / "staging")
    update_df = lines(
        spark,
        line(tran_uid="plot", postcode="B7 7AA", paon="PLOT 9"),
        line(tran_uid="H1", postcode="", **FLAT),
        line(tran_uid="in two outcodes", postcode=""),
        line(tran_uid="unknown", postcode="", paon="99"),
        line(tran_uid="staged", postcode="", **FLAT),
    )
    jobs.stage_batch(staging, "month", update_df)
    jobs.apply_staged(loaded, "month", staging)
    for batch, expected in (
        ("first", {"H5": "B7-0001", "staged": "B1-0001"}),
        ("second", {}),
    ):
        readmission.readmit_sales(loaded, batch)
        assert get_property_ids_by_transaction(loaded, batch) == expected
        quarantined = collect_sorted_rows(loaded.read("quarantine"), "seq", "reason")
        assert quarantined == [(seq, "short_outcode") for seq in (2, 3, 4)]
    doc_ids = collect_sorted_rows(loaded.transactions(), "doc_id")
    assert len({*doc_ids}) == len(doc_ids) == 7


def test_load_accounts_for_every_line_and_assigns_contiguous_ids(
    spark, awkward_folder, tmp_path
):
    history_df = read_table(spark, awkward_folder, "history_lines")
    store = PropertyStore(spark, tmp_path, "json", {"compression": "gzip"})
    jobs.load_history(store, "history", history_df.repartition(7))

    processed_df = (
        store.transactions().select("seq").union(store.read("quarantine").select("seq"))
    )
    assert collect_sorted_rows(processed_df) == collect_sorted_rows(history_df, "seq")
    expected_ids = [
        f"{outcode}-{n:04d}"
        for outcode, counter in collect_sorted_rows(store.counters())
        for n in range(1, counter + 1)
    ]
    assert sorted(row.property_id for row in store.properties().collect()) == sorted(
        expected_ids
    )
    violations = find_integrity_violations(store.properties(), store.transactions())
    assert {row.finding for row in violations.collect()} == {"repeated_tran_uid"}
