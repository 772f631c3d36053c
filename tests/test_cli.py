import pytest

from deedbook.catalogue import get_all_queries
from deedbook.cli import main
from deedbook.sources.batches import TableSet
from deedbook.sources.store import PropertyStore
from deedbook.streaming.records import latest_sales
from tests.builders import line
from tests.compare import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command with `~` expanded to `tmp_path` and return its stdout."""

    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_csv_to_report(spark, tmp_path, run):
    files = {
        "complete.csv": [
            line(tran_uid="a", price=100),
            line(district="HULL"),
            "cut off",
        ],
        "2023-01.csv": [line(tran_uid="b", price=150, date_tran="2023-01-05")],
        "2023-02.csv": [line(tran_uid="c", paon="8")],
    }
    for name, csv_lines in files.items():
        (tmp_path / name).write_text("\n".join(csv_lines))

    load_output = run(
        "load ~/complete.csv --batch all --store ~/store --district BIRMINGHAM"
    )
    assert "transactions: 1 rows" in load_output and "quarantine: 1 rows" in load_output
    run("stage ~/2023-01.csv --monthly --batch jan --staging ~/staging")
    run("apply-staged --batch jan --staging ~/staging --store ~/store --format orc")
    run("deliver ~/2023-02.csv --batch feb --feed ~/feed")
    run("follow --feed ~/feed --store ~/store")
    run("repair counters --store ~/store")

    transactions = PropertyStore(spark, tmp_path / "store").transactions()
    property_ids = dict(collect_sorted_rows(transactions, "tran_uid", "property_id"))
    assert property_ids == {"a": "B1-0001", "b": "B1-0001", "c": "B1-0002"}
    assert "finished: all, jan, " in run("status --store ~/store")
    run("query repeat_sale_pairs --tables ~/store --save ~/pairs")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "pairs")), "price_factor"
    ) == [(1.5,)]
    export_path = run("export extract --store ~/store --output ~/out").strip()
    assert spark.read.text(export_path).count() == 3


def test_strict_load_exits_with_error_on_malformed_input(tmp_path, run):
    (tmp_path / "complete.csv").write_text("cut off")
    with pytest.raises(SystemExit, match="1 unreadable lines"):
        run("load ~/complete.csv --batch all --store ~/store --strict")


def test_list_shows_every_query_with_description(run):
    listing = run("list")
    assert all(f"  {name}: " in listing for name in get_all_queries())


def test_forwarded_store_can_be_imported_and_updated_without_id_reuse(
    spark, tmp_path, run
):
    (tmp_path / "complete.csv").write_text(
        f"{line(tran_uid='a')}\n{line(tran_uid='b', paon='8')}"
    )
    (tmp_path / "later.csv").write_text(
        f"{line(tran_uid='c', paon='9')}\n{line(tran_uid='d')}"
    )
    run("load ~/complete.csv --batch all --store ~/old")
    run(
        "forward --batch all --store ~/old --connector json"
        " --properties path=~/dump/properties --transactions path=~/dump/transactions"
    )
    run("import ~/dump --store ~/new")
    run("update ~/later.csv --batch later --store ~/new")
    run("repair small-files --store ~/new")

    store = PropertyStore(spark, tmp_path / "new")
    property_ids = dict(
        collect_sorted_rows(store.transactions(), "tran_uid", "property_id")
    )
    assert property_ids == {
        "a": "B1-0001",
        "b": "B1-0002",
        "c": "B1-0003",
        "d": "B1-0001",
    }
    assert len(store.paths("transactions")) == 1
    export_path = run("export documents --store ~/new --output ~/out").strip()
    document = spark.read.json(export_path).filter("property_id = 'B1-0001'").first()
    assert [sale.tran_uid for sale in document.transactions] == ["a", "d"]


def test_latest_sales_breaks_ties_by_file_order_before_line_number(
    spark, tmp_path, run
):
    for month, csv_lines in (
        ("2023-01", ["", line(price=1)]),
        ("2023-02", [line(price=2)]),
    ):
        (tmp_path / f"{month}.csv").write_text("\n".join(csv_lines))
        run(f"deliver ~/{month}.csv --batch {month} --feed ~/feed")
        run("stream latest-sales --feed ~/feed --output ~/latest")
    latest_df = latest_sales(TableSet(spark, tmp_path / "latest"))
    assert collect_sorted_rows(latest_df, "price", "line_count") == [(2, 2)]


def test_export_fails_on_missing_store(run):
    with pytest.raises(SystemExit, match="holds no finished table"):
        run("export sales --store ~/mistyped --output ~/out")


def test_incremental_monthly_ingest_matches_bulk_and_is_idempotent(
    spark, tmp_path, run
):
    (tmp_path / "in").mkdir()
    for name in ("january_2023.txt", "february_2023.txt"):
        (tmp_path / "in" / name).write_text(f"cut off\n{line(tran_uid=name)}")
    run("ingest months ~/in --output ~/together")
    for month in ("february", "january", "february"):
        run(f"ingest months ~/in/{month}_2023.txt --output ~/singly")
    bulk, incremental = (
        TableSet(spark, tmp_path / name) for name in ("together", "singly")
    )
    for table in ("sales", "quarantine"):
        assert collect_sorted_rows(bulk.read(table)) == collect_sorted_rows(
            incremental.read(table)
        )
    assert [
        row.file_month.month
        for row in incremental.read("sales").orderBy("seq").collect()
    ] == [1, 2]
    assert collect_sorted_rows(incremental.read("quarantine"), "line_no") == [
        (1,),
        (1,),
    ]


def test_external_update_and_import_respect_counters_above_max_id(spark, tmp_path, run):
    (tmp_path / "dump" / "properties").mkdir(parents=True)
    (tmp_path / "counters").mkdir()
    (tmp_path / "counters" / "saved.json").write_text('{"_id": "B1", "value": 40}')
    (tmp_path / "first.csv").write_text(line(tran_uid="a"))
    (tmp_path / "second.csv").write_text(line(tran_uid="b", postcode="B2 1AA"))
    run(
        "update-external ~/first.csv --month 2023-01 --batch jan --counters path=~/counters"
        " --properties path=~/dump/properties --transactions path=~/dump/transactions"
        " --quarantine path=~/quarantine"
    )
    (tmp_path / "counters" / "more.json").write_text('{"_id": "B2", "value": 7}')
    run("import ~/dump --store ~/store --counters path=~/counters")
    run("update ~/second.csv --batch feb --store ~/store")
    transactions = PropertyStore(spark, tmp_path / "store").transactions()
    assert collect_sorted_rows(transactions, "tran_uid", "property_id") == [
        ("a", "B1-0041"),
        ("b", "B2-0008"),
    ]
