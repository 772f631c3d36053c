"""Check that a hot key's rows are spread across partitions when broadcast joins are disabled."""

from pyspark.sql.functions import spark_partition_id

from deedbook import schema
from deedbook.operators.cleaning import clean_and_key
from deedbook.plans.extracts.export import build_property_documents
from deedbook.plans.quality.duplicates import find_duplicate_registrations
from deedbook.streaming.records import match_additions_to_corrections
from tests.builders import frame, sale


def get_max_partition_share(df, settings) -> float:
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        partition_ids = [
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_hot_property_pages_are_spread_across_partitions(spark, as_if_large, settings):
    properties = frame(spark, [sale(property_id="B1-0001")], schema.PROPERTIES_SCHEMA)
    sales = frame(
        spark, [sale(property_id="B1-0001")] * 600, schema.TRANSACTIONS_SCHEMA
    )
    assert (
        get_max_partition_share(
            build_property_documents(properties, sales, page_size=10), settings
        )
        < 0.35
    )


def test_hot_transaction_corrections_are_spread_across_partitions(
    spark, as_if_large, settings
):
    status_expr = "IF(id = 0, 'A', 'C') AS record_stat"
    records = spark.range(600).selectExpr(
        "id seq", "'T' tran_uid", "1 month", "id price", status_expr
    )
    pairs = match_additions_to_corrections(records, records, 3)
    assert pairs.count() == 599 and get_max_partition_share(pairs, settings) < 0.35


def test_duplicate_registration_pages_are_spread_across_partitions(
    spark, as_if_large, settings
):
    records = [sale(tran_uid=f"{n % 500:03d}") for n in range(7, 607)] + [
        sale(price=1)
    ] * 2
    sales = clean_and_key(frame(spark, records, schema.SALES_SCHEMA))
    (unpaginated_row,), paginated_df = find_duplicate_registrations(
        sales
    ).collect(), find_duplicate_registrations(sales, 10)
    pages = paginated_df.orderBy("page").collect()
    assert [
        uid for page in pages for uid in page.tran_uids
    ] == unpaginated_row.tran_uids
    assert {(len(p.tran_uids), p.row_count, p.first_tran_uid) for p in pages} == {
        (10, 600, "007")
    }
    assert get_max_partition_share(paginated_df, settings) < 0.35
