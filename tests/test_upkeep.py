"""Test the results and idempotency of store repairs and merges."""

import pytest

from deedbook.catalogue import get_all_queries
from deedbook.plans.loading import jobs
from deedbook.plans.upkeep import merges, repairs
from deedbook.plans.upkeep.audits import find_integrity_violations
from deedbook.schema import ADDRESS_FIELDS, TRANSACTION_FIELDS
from deedbook.sources.store import PropertyStore, open_overlay_store
from deedbook.sources.tables import read_table
from tests.builders import line, lines, read_table_rows, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def store(spark, awkward_folder, tmp_path):
    return open_overlay_store(spark, awkward_folder, tmp_path)


def collect_findings(store) -> set[str]:
    violations_df = find_integrity_violations(store.properties(), store.transactions())
    return {row.finding for row in violations_df.collect()}


def snapshot_store(store):
    return (
        collect_sorted_rows(store.properties(), "property_id", *ADDRESS_FIELDS),
        collect_sorted_rows(store.transactions(), "property_id", *TRANSACTION_FIELDS),
        collect_sorted_rows(store.counters()),
    )


@pytest.mark.parametrize(
    ("repair", "mended"),
    [
        (repairs.merge_duplicates, {"key_with_several_ids", "repeated_property"}),
        (repairs.reissue_colliding_ids, {"id_on_several_keys"}),
        (repairs.remove_copies, set()),
        (repairs.recount, set()),
    ],
)
def test_repair_resolves_findings_and_is_idempotent(store, repair, mended):
    before = snapshot_store(store)
    assert mended <= collect_findings(store)
    repair(store)
    repaired = snapshot_store(store)
    assert repaired != before and not mended & collect_findings(store)
    repair(store)
    assert snapshot_store(store) == repaired


@pytest.mark.parametrize("merge", [merges.merge_corrections, merges.upsert_addresses])
def test_merge_is_idempotent(spark, awkward_folder, store, merge):
    monthly_df = read_table(spark, awkward_folder, "monthly_lines")
    merge(store, "first", monthly_df)
    merged = snapshot_store(store)
    merge(store, "second", monthly_df)
    assert snapshot_store(store) == merged


def test_merge_applies_latest_record_per_transaction(spark, tmp_path):
    store = PropertyStore(spark, tmp_path)
    history_lines = [
        line(tran_uid=tran_uid, price=1)
        for tran_uid in ("kept", "changed", "deleted", "revived")
    ]
    jobs.load_history(store, "history", lines(spark, *history_lines))
    corrections_df = lines(
        spark,
        line(tran_uid="changed", price=2, record_stat="C"),
        line(tran_uid="deleted", record_stat="D"),
        line(tran_uid="revived", record_stat="D"),
        line(tran_uid="revived", price=3),
        line(tran_uid="unknown", price=4, paon="8", record_stat="C"),
        line(tran_uid="never there", record_stat="D"),
    )
    merges.merge_corrections(store, "corrections", corrections_df)
    assert collect_sorted_rows(
        store.transactions(), "tran_uid", "price", "property_id"
    ) == [
        ("changed", 2, "B1-0001"),
        ("kept", 1, "B1-0001"),
        ("revived", 3, "B1-0001"),
        ("unknown", 4, None),
    ]


@pytest.mark.parametrize(
    ("repair", "column"),
    [
        (repairs.remove_copies, "copy_count"),
        (repairs.merge_duplicates, "old_property_id"),
    ],
)
def test_rerunning_repair_preserves_audit_column(store, repair, column):
    repair(store)
    first_run_rows = collect_sorted_rows(store.transactions(), "doc_id", column)
    repair(store)
    assert collect_sorted_rows(store.transactions(), "doc_id", column) == first_run_rows


def test_incremental_merge_deduplicates_only_new_records(spark, tmp_path, monkeypatch):
    store = PropertyStore(spark, tmp_path)
    captured_dfs = []
    original_fn = merges.current_transactions
    jobs.load_history(
        store, "history", lines(spark, *(line(tran_uid=uid, price=1) for uid in "abcd"))
    )
    merges.merge_corrections(store, "first", lines(spark, line(tran_uid="a", price=2)))
    jobs.update_store(store, "month", lines(spark, line(tran_uid="b", record_stat="D")))
    monkeypatch.setattr(
        merges,
        "current_transactions",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    merges.merge_corrections(store, "second", lines(spark, line(tran_uid="c", price=3)))
    assert collect_sorted_rows(store.transactions(), "tran_uid", "price") == [
        ("a", 2),
        ("c", 3),
        ("d", 1),
    ]
    assert [collect_sorted_rows(df, "tran_uid") for df in captured_dfs] == [
        [("b",), ("c",)]
    ]


def test_unmatched_sales_are_not_grouped_as_a_property(spark, awkward_folder, tmp_path):
    store = open_overlay_store(spark, awkward_folder, tmp_path / "store")
    merges.merge_corrections(
        store, "month", read_table(spark, awkward_folder, "monthly_lines")
    )
    sales = [row.asDict() for row in store.transactions().collect()]
    matched_sales = [row for row in sales if row["property_id"] is not None]
    assert len(sales) - len(matched_sales) > 20
    matched_only_folder = write_tables(
        tmp_path / "placed",
        stored_transactions=matched_sales,
        stored_properties=read_table_rows(awkward_folder, "stored_properties"),
    )

    def run_query(name: str, folder: str = store.folder.path):
        return get_all_queries()[name](spark, folder)

    for name in ("repeat_sale_pairs", "repeat_sales_index"):
        assert_same_rows(
            run_query(name).collect(), run_query(name, matched_only_folder).collect()
        )
    resold_count = (
        run_query("holding_period_survival").groupBy().sum("resold").first()[0]
    )
    assert resold_count == run_query("repeat_sale_pairs").count()
    assert run_query("indexed_property_values").filter("property_id IS NULL").isEmpty()
    propensity_df = get_all_queries()["resale_propensity"](
        spark, store.folder.path, year=2024
    )
    assert propensity_df.filter("property_id IS NULL").isEmpty()
    audit_df = run_query("store_integrity_audit")
    assert audit_df.filter("subject IS NULL").isEmpty()
    assert audit_df.filter("finding = 'sale_without_property'").count() == len(
        sales
    ) - len(matched_sales)
