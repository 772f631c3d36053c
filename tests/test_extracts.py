import json
from datetime import date
from pathlib import Path

from deedbook import schema
from deedbook.operators.cleaning import Region
from deedbook.operators.parsing import parse_lines
from deedbook.plans.extracts import export, ingest, queries
from deedbook.plans.identity.queries import cogroup_sales_ids
from deedbook.sources.batches import TableSet
from deedbook.sources.lines import read_text_lines
from tests.builders import frame, line, lines, monthly_lines, sale
from tests.compare import collect_sorted_rows


def test_redelivered_file_overwrites_only_its_own_month(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    initial_files = {
        1: [line(price=1)],
        2: [line(price=2), "cut off"],
        3: [line(price=3)],
    }
    redelivered_files = {2: [line(price=20), line(price=21)], 3: [""]}
    for files in (initial_files, redelivered_files, redelivered_files):
        ingest.ingest_monthly_files(tables, monthly_lines(spark, files))
    assert collect_sorted_rows(tables.read("sales"), "file_month", "price") == [
        (date(2023, 1, 1), 1),
        (date(2023, 2, 1), 20),
        (date(2023, 2, 1), 21),
    ]
    quarantined = collect_sorted_rows(tables.read("quarantine"), "file_month", "reason")
    assert quarantined == [(date(2023, 3, 1), "blank")]


def test_read_region_prunes_other_partitions(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    districts = ["HULL, CITY OF", "HULL  CITY OF", "", "YORK"]
    ingest.split_by_region(
        tables, lines(spark, *(line(district=name) for name in districts))
    )
    (york_file,) = tmp_path.rglob("district_folder=YORK-*/*.parquet")
    york_file.write_bytes(b"spoilt on purpose, so that reading this file would fail")
    for name in districts[:3]:
        assert collect_sorted_rows(
            ingest.read_region(tables, Region(district=name)), "district"
        ) == [(name,)]


def test_exported_lines_round_trip_in_stored_order(spark, awkward_folder, tmp_path):
    exported_df = queries.export_store_as_extract(spark, awkward_folder, tmp_path)
    lines_df = read_text_lines(spark, TableSet(spark, tmp_path).paths("extract"))
    parsed_rows = (
        parse_lines(lines_df).orderBy("seq").select("raw_line", "reason").collect()
    )
    assert parsed_rows == [
        (row.raw_line, None) for row in exported_df.orderBy("doc_id").collect()
    ]


def test_export_paginates_documents_and_writes_orphans_separately(
    spark, tmp_path, as_if_large
):
    properties = [sale(property_id="B1-0001"), sale(property_id="B1-0002")]
    sales = [sale(property_id="B1-0001", price=n) for n in range(25)]
    sales.append(sale(property_id="B9-0009"))
    target = TableSet(spark, tmp_path)
    export.export_documents(
        target,
        frame(spark, properties, schema.PROPERTIES_SCHEMA),
        frame(spark, sales, schema.TRANSACTIONS_SCHEMA),
        page_size=10,
    )
    files = Path(*target.paths("documents")).glob("*.json")
    documents = [
        json.loads(json_line)
        for file in files
        for json_line in file.read_text().splitlines()
    ]
    pages = {
        (document["property_id"], document["page"]): [
            t["price"] for t in document["transactions"]
        ]
        for document in documents
    }
    assert pages == {
        ("B1-0001", 1): list(range(10)),
        ("B1-0001", 2): list(range(10, 20)),
        ("B1-0001", 3): list(range(20, 25)),
        ("B1-0002", 1): [],
    }
    assert collect_sorted_rows(target.read("orphans"), "property_id") == [("B9-0009",)]


def test_concatenated_cogroup_pages_match_unpaginated_result(
    spark, awkward_folder, as_if_large
):
    concatenated = {}
    for page in (
        cogroup_sales_ids(spark, awkward_folder, page_size=7).orderBy("page").collect()
    ):
        assert len(page.tran_uids) + len(page.property_ids) <= 7
        tran_uids, property_ids = concatenated.get(page.property_key, ([], []))
        concatenated[page.property_key] = (
            tran_uids + page.tran_uids,
            property_ids + page.property_ids,
        )
    unpaginated = cogroup_sales_ids(spark, awkward_folder).collect()
    assert concatenated == {
        row.property_key: (row.tran_uids, row.property_ids) for row in unpaginated
    }


def test_republishing_overwrites_table_and_quarantines_invalid_sales(spark, tmp_path):
    versions = [
        {"tran_uid": "good"},
        {"tran_uid": "spoilt"},
        {"tran_uid": "spoilt", "date_tran": "2020-02-30"},
        {"tran_uid": "free", "price": 0},
        {"tran_uid": "deleted", "record_stat": "D"},
    ]
    transactions = frame(
        spark,
        [sale(property_id="B1-0001", **v) for v in versions],
        schema.TRANSACTIONS_SCHEMA,
    )
    target = TableSet(spark, tmp_path)
    for _ in range(2):
        export.publish_sales(
            target, frame(spark, [], schema.PROPERTIES_SCHEMA), transactions
        )
    published = collect_sorted_rows(
        target.read("sales"), "tran_uid", "street", "has_property"
    )
    assert published == [("good", "", False)]
    assert Path(*target.paths("sales"), "sale_year=2020").is_dir()
    assert collect_sorted_rows(target.read("set_aside"), "tran_uid", "reason") == [
        ("free", "unpriced"),
        ("spoilt", "undated"),
    ]
