"""Read-only store audits: integrity checks and reconciliation against a published extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from deedbook.functions.keys import extract_id_prefix
from deedbook.operators.cleaning import with_key
from deedbook.operators.current import (
    current_transactions,
    filter_sales_with_property_id,
)
from deedbook.operators.grouping import last_row_per_group
from deedbook.schema import ADDRESS_FIELDS, TRANSACTION_FIELDS

# Property ID checks, as finding name -> (violation condition, row count column).
_ID_INTEGRITY_CHECKS = {
    "orphan_transactions": ("property_rows IS NULL", "transaction_rows"),
    "property_without_sales": ("transaction_rows IS NULL", "property_rows"),
    "id_on_several_keys": ("several_keys", "property_rows"),
    "repeated_property": ("repeated", "property_rows"),
    "id_outcode_mismatch": ("misplaced", "property_rows"),
}


def _check_id_integrity(properties: DataFrame, transactions: DataFrame) -> DataFrame:
    property_stats = (
        with_key(properties.groupBy("property_id", *ADDRESS_FIELDS).count())
        .groupBy("property_id")
        .agg(
            F.sum("count").alias("property_rows"),
            (F.min("property_key") < F.max("property_key")).alias("several_keys"),
            (F.max("count") > 1).alias("repeated"),
            bool_or(~extract_id_prefix().eqNullSafe(col("outcode"))).alias("misplaced"),
        )
    )
    transaction_counts = filter_sales_with_property_id(transactions).groupBy(
        "property_id"
    )
    transaction_counts = transaction_counts.agg(count("*").alias("transaction_rows"))
    stack_args = ", ".join(
        f"'{name}', {condition}, {count_column}"
        for name, (condition, count_column) in _ID_INTEGRITY_CHECKS.items()
    )
    return (
        property_stats.join(transaction_counts, "property_id", "full")
        .selectExpr(
            "property_id AS subject",
            f"stack({len(_ID_INTEGRITY_CHECKS)}, {stack_args}) AS (finding, applies, row_count)",
        )
        .filter("applies")
    )


def find_integrity_violations(
    properties: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Find referential integrity and uniqueness violations in properties and transactions."""
    duplicate_transactions = (
        transactions.groupBy(col("tran_uid").alias("subject"))
        .agg(count("*").alias("row_count"), lit("repeated_tran_uid").alias("finding"))
        .filter("row_count > 1")
    )
    keys_with_multiple_ids = (
        with_key(properties)
        .groupBy(col("property_key").alias("subject"))
        .agg(
            count("*").alias("row_count"),
            lit("key_with_several_ids").alias("finding"),
            (F.min("property_id") < F.max("property_id")).alias("applies"),
        )
        .filter("applies")
    )
    id_findings, transaction_findings, key_findings = (
        findings.select("finding", "subject", "row_count")
        for findings in (
            _check_id_integrity(properties, transactions),
            duplicate_transactions,
            keys_with_multiple_ids,
        )
    )
    null_id_counts = (
        transactions.filter("property_id IS NULL").groupBy("tran_uid").count()
    )
    null_id_findings = null_id_counts.selectExpr(
        "'sale_without_property'", "tran_uid", "count"
    )
    return (
        id_findings.union(transaction_findings)
        .union(key_findings)
        .union(null_id_findings)
    )


def reconcile_transactions(
    extract_sales: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the transactions whose latest versions differ between the extract and the store."""
    compared_fields = [name for name in TRANSACTION_FIELDS if name != "tran_uid"]
    published = last_row_per_group(extract_sales, ["tran_uid"], "seq")
    stored = current_transactions(transactions)
    changed_fields = [
        expr(f"IF(published.{name} <> stored.{name}, '{name}', NULL)")
        for name in compared_fields
    ]
    difference = (
        when(isnull("stored"), "only_in_extract")
        .when(isnull("published"), "only_in_store")
        .otherwise("changed")
    )
    return (
        published.select("tran_uid", struct(*compared_fields).alias("published"))
        .join(
            stored.select("tran_uid", struct(*compared_fields).alias("stored")),
            "tran_uid",
            "full",
        )
        .filter("published IS DISTINCT FROM stored")
        .select(
            "tran_uid",
            difference.alias("difference"),
            concat_ws(",", *changed_fields).alias("changed_fields"),
            col("published.price").alias("extract_price"),
            col("stored.price").alias("stored_price"),
        )
    )
