"""Test that streaming output is independent of micro-batch boundaries and restarts."""

from datetime import date

import pytest

from deedbook.catalogue import get_area_queries
from deedbook.crosscheck import load_sql
from deedbook.plans.loading.jobs import update_store
from deedbook.sources.batches import TableSet
from deedbook.sources.store import PropertyStore
from deedbook.streaming import records, totals
from deedbook.streaming.feed import FileFeed, LostCheckpointError
from deedbook.streaming.store import keep_store_updated
from tests.builders import line, lines, monthly_lines
from tests.compare import assert_matches_sql, collect_sorted_rows

STREAMING_QUERIES = get_area_queries("streaming")


def uncommit_last_micro_batch(root) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the output was written."""
    (commits_dir,) = root.glob("checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_incremental_run_matches_sql_after_micro_batch_replay(
    spark, awkward_folder, tmp_path, name
):
    STREAMING_QUERIES[name](spark, awkward_folder, tmp_path, files_per_run=1)
    uncommit_last_micro_batch(tmp_path)
    restarted_df = STREAMING_QUERIES[name](
        spark, awkward_folder, tmp_path, files_per_run=12
    )
    assert_matches_sql(restarted_df, load_sql(name), awkward_folder)


def test_new_property_uses_address_from_its_first_file(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed")
    store = PropertyStore(spark, tmp_path / "store")
    feed.deliver(
        "january", monthly_lines(spark, {1: ["", line(), line(postcode="B1 1AB")]})
    )
    feed.deliver("february", monthly_lines(spark, {2: [line(paon="8"), *[line()] * 3]}))
    keep_store_updated(feed.lines(), store)
    assert collect_sorted_rows(
        store.properties(), "property_id", "paon", "postcode"
    ) == [
        ("B1-0001", "7", "B1 1AB"),
        ("B1-0002", "8", "B1 1AA"),
    ]
    assert store.transactions().select("doc_id").distinct().count() == 6
    assert collect_sorted_rows(store.read("quarantine"), "reason") == [("blank",)]


def test_corrections_update_district_totals(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed")
    tables = TableSet(spark, tmp_path / "totals")
    files = [
        (
            [line(tran_uid="a", price=10), line(tran_uid="b", price=5)],
            [("BIRMINGHAM", 2, 15)],
        ),
        (
            [
                line(tran_uid="a", price=7, district="HULL"),
                line(tran_uid="b", record_stat="D"),
            ],
            [("HULL", 1, 7)],
        ),
    ]
    for month, (texts, expected) in enumerate(files, start=1):
        feed.deliver(str(month), monthly_lines(spark, {month: texts}))
        totals.track_district_totals(feed.lines(), tables)
        assert (
            collect_sorted_rows(
                tables.read("totals"), "district", "sale_count", "total_price"
            )
            == expected
        )


def test_month_is_finalised_by_fourth_subsequent_file(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed")
    tables = TableSet(spark, tmp_path / "totals")
    january_sale = line(date_tran="2023-01-31", price=10)
    closed_totals = [(date(2023, 1, 1), "WEST MIDLANDS", 2, 20)]
    for month, texts, expected in (
        (4, [january_sale, january_sale, line(date_tran="2031-01-01")], []),
        (5, ["not even a sale"], closed_totals),
        (6, [january_sale], closed_totals),
    ):
        feed.deliver(str(month), monthly_lines(spark, {month: texts}))
        totals.publish_closed_months(feed.lines(), tables)
        assert collect_sorted_rows(tables.read("closed_totals")) == expected
    assert collect_sorted_rows(tables.read("late_sales"), "file_month", "price") == [
        (date(2023, 6, 1), 10)
    ]


def test_micro_batch_name_collision_does_not_skip_files(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed")
    store = PropertyStore(spark, tmp_path / "store")
    update_store(store, "update-0", lines(spark, line(tran_uid="by hand")))
    feed.deliver("january", monthly_lines(spark, {1: [line(tran_uid="streamed")]}))
    keep_store_updated(feed.lines(), store)
    assert collect_sorted_rows(store.transactions(), "tran_uid") == [
        ("by hand",),
        ("streamed",),
    ]

    (tmp_path / "store" / "checkpoints").rename(tmp_path / "misplaced")
    with pytest.raises(LostCheckpointError):
        keep_store_updated(feed.lines(), store)


def test_late_arriving_file_is_paired_with_earlier_and_later_records(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed")
    tables = TableSet(spark, tmp_path / "pairs")
    for month, statuses in ((4, "C"), (5, "D"), (1, "AC"), (2, "D")):
        texts = [line(record_stat=status, price=month) for status in statuses]
        feed.deliver(str(month), monthly_lines(spark, {month: texts}))
        records.pair_corrections(feed.lines(), tables)
    pairs = collect_sorted_rows(
        tables.read("pairs"), "months_between", "corrected_price"
    )
    assert pairs == [(0, 1), (1, 2), (3, 4)]


def test_small_file_appends_to_latest_sales_without_rewrite(spark, tmp_path):
    feed = FileFeed(spark, tmp_path / "feed")
    tables = TableSet(spark, tmp_path / "latest")
    files = {
        1: [line(paon=paon, price=1) for paon in "789"],
        2: [line(date_tran="2023-02-01")],
    }
    for month, texts in files.items():
        feed.deliver(str(month), monthly_lines(spark, {month: texts}))
        records.track_latest_sales(feed.lines(), tables)
    assert [
        spark.read.parquet(path).count() for path in tables.paths("latest_sales")
    ] == [3, 1]
    assert collect_sorted_rows(records.latest_sales(tables), "price") == [
        (100_000,),
        (1,),
        (1,),
    ]
