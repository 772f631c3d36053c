"""Tests for updating and forwarding to external collections, simulated with JSON directories."""

import pytest

from deedbook.plans.loading import external, jobs
from deedbook.plans.loading.rules import LoadRules, LookupScope, NumberingStart
from deedbook.plans.upkeep import merges
from deedbook.sources.batches import MissingTableError
from deedbook.sources.store import PropertyStore
from deedbook.sources.tables import ExternalTable
from tests.builders import frame, line, lines
from tests.compare import collect_sorted_rows

LOAD_RULES = LoadRules(lookup=LookupScope.POSTCODE, number_after=NumberingStart.COUNTER)
MONTHLY_UPDATE_LINES = (
    line(tran_uid="known"),
    line(tran_uid="new", paon="8"),
    line(tran_uid="newer", paon="9"),
    line(tran_uid="dropped", postcode=""),
    "cut off",
)


@pytest.fixture
def collections(tmp_path):
    names = "properties", "transactions", "counters", "quarantine"
    tables = (ExternalTable("json", {"path": str(tmp_path / name)}) for name in names)
    return external.DocumentCollections(*tables)


@pytest.fixture
def filled(spark, collections):
    """Seed the collections with one property without an `_id` and a counter far ahead of it."""
    columns = "PropertyID STRING, Postcode STRING, PAON STRING, Street STRING"
    collections.properties.append(
        frame(spark, [("B1-0001", "B1 1AA", "7", "ELM ROAD")], columns)
    )
    collections.counters.append(
        frame(spark, [("B1", 40), ("ZZ9", 2)], "_id STRING, value BIGINT")
    )
    return collections


def snapshot_collections(spark, collections) -> list:
    sales = external.read_transactions(spark, collections.transactions)
    return [
        collect_sorted_rows(
            external.read_properties(spark, collections.properties),
            "property_id",
            "paon",
        ),
        collect_sorted_rows(sales, "tran_uid", "property_id"),
        collect_sorted_rows(external.read_counters(spark, collections.counters)),
    ]


EXPECTED_ROWS_AFTER_UPDATE = [
    [("B1-0001", "7"), ("B1-0041", "8"), ("B1-0042", "9")],
    [("known", "B1-0001"), ("new", "B1-0041"), ("newer", "B1-0042")],
    [("B1", 42), ("ZZ9", 2)],
]


def test_update_retry_is_idempotent_after_partial_writes(spark, filled, monkeypatch):
    original_append = ExternalTable.append
    update_df = lines(spark, *MONTHLY_UPDATE_LINES)
    for failing_table in (
        filled.properties,
        filled.transactions,
        filled.quarantine,
        filled.counters,
    ):

        def append_or_fail(table, df):
            original_append(
                table,
                (
                    df.sort("_id", ascending=False).limit(1)
                    if table == failing_table
                    else df
                ),
            )
            if table == failing_table:
                raise OSError("connection lost")

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(ExternalTable, "append", append_or_fail)
            external.update_collections(filled, "january", update_df, LOAD_RULES)
    external.update_collections(filled, "january", update_df, LOAD_RULES)
    assert snapshot_collections(spark, filled) == EXPECTED_ROWS_AFTER_UPDATE
    reasons = collect_sorted_rows(filled.quarantine.scan(spark, "reason STRING"))
    assert reasons == [("malformed",), ("short_outcode",)]


def test_updates_are_incremental_and_earlier_runs_can_be_replayed(spark, filled):
    february_df = lines(
        spark, line(tran_uid="again", paon="8"), line(tran_uid="other", paon="10")
    )
    for run_id, raw_lines in (
        ("january", MONTHLY_UPDATE_LINES),
        ("february", None),
        ("january", MONTHLY_UPDATE_LINES),
    ):
        external.update_collections(
            filled, run_id, lines(spark, *raw_lines) if raw_lines else february_df
        )
    properties, sales, counters = snapshot_collections(spark, filled)
    assert properties == [*EXPECTED_ROWS_AFTER_UPDATE[0], ("B1-0043", "10")]
    assert sales == [
        ("again", "B1-0041"),
        *EXPECTED_ROWS_AFTER_UPDATE[1],
        ("other", "B1-0043"),
    ]
    assert counters == [("B1", 43), ("ZZ9", 2)]


@pytest.fixture
def property_reads(filled, monkeypatch):
    """Capture the filter predicate of each properties scan as a string."""
    original_scan, filters = ExternalTable.scan, []

    def scan_spy(table, spark, columns, where=None, may_be_new=False):
        if table == filled.properties:
            filters.append("" if where is None else str(where))
        return original_scan(table, spark, columns, where, may_be_new)

    monkeypatch.setattr(ExternalTable, "scan", scan_spy)
    return filters


def test_property_files_are_scanned_twice_without_postcode_filter(
    spark, filled, property_reads
):
    external.update_collections(
        filled, "january", lines(spark, *MONTHLY_UPDATE_LINES), LOAD_RULES
    )
    assert property_reads == ["", ""]
    assert snapshot_collections(spark, filled) == EXPECTED_ROWS_AFTER_UPDATE


def test_postcode_filter_is_pushed_down_to_database(
    spark, filled, property_reads, monkeypatch
):
    monkeypatch.setattr(ExternalTable, "is_files", lambda table: False)
    external.update_collections(
        filled, "january", lines(spark, *MONTHLY_UPDATE_LINES), LOAD_RULES
    )
    assert "B1 1AA" in property_reads[-1]
    assert snapshot_collections(spark, filled) == EXPECTED_ROWS_AFTER_UPDATE


def test_missing_collection_raises_instead_of_reading_as_empty(spark, collections):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        external.update_collections(
            collections, "january", lines(spark, *MONTHLY_UPDATE_LINES)
        )


def test_forward_batch_is_idempotent_after_table_rewrite(spark, tmp_path, collections):
    for outcode in ("B1", "B2"):
        store = PropertyStore(spark, tmp_path / outcode)
        jobs.load_history(store, "all", lines(spark, line(postcode=f"{outcode} 1AA")))
        update_df = lines(spark, line(tran_uid="later", paon="8"))
        merges.upsert_addresses(store, "addresses", update_df)
        merges.merge_corrections(store, "corrections", update_df)
        for _ in range(2):
            external.forward_batch(store, "all", collections)
    assert snapshot_collections(spark, collections) == [
        [("B1-0001", "7"), ("B2-0001", "7")],
        [("{T}", "B1-0001"), ("{T}", "B2-0001")],
        [("B1", 1), ("B2", 1)],
    ]
    for batch in ("corrections", "mistyped"):
        with pytest.raises(MissingTableError):
            external.forward_batch(store, batch, collections)
