"""Classify incoming change records by their actual effect on the transaction table.

The record status alone is unreliable: additions can be duplicated, changes can refer to unknown
transactions, and deletions can be reversed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, struct, when

from deedbook.operators.current import current_transactions
from deedbook.operators.ordering import group_and_sort
from deedbook.operators.skew import prefilter_by_keys
from deedbook.schema import TRANSACTION_FIELDS
from deedbook.sources.scratch import materialise

_CONTENT_FIELDS = [
    name for name in TRANSACTION_FIELDS if name not in ("tran_uid", "record_stat")
]


def classify_change_records(
    monthly_sales: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Label each monthly record with its `effect` on the previous version, stored or monthly.

    The effect is `inserted`, `updated`, `deleted`, or `none` for a duplicate or the deletion of a
    nonexistent transaction. `old_price` is null if the transaction did not exist before, and
    `new_price` if it does not exist after, so the log sums to the change in the table's total.
    """
    version = struct(expr("record_stat <> 'D' AS is_live"), *_CONTENT_FIELDS).alias(
        "version"
    )
    incoming = materialise(
        monthly_sales.select("tran_uid", "file_month", "seq", version)
    )
    candidates = prefilter_by_keys(transactions, incoming, "tran_uid", incoming.count())
    stored = current_transactions(candidates).select("tran_uid", version)

    # Stored versions have a null file_month here, so they sort before all monthly versions.
    versions = incoming.unionByName(stored, allowMissingColumns=True)
    ordered_versions = group_and_sort(
        versions, ["tran_uid"], ["file_month", "seq"], like=incoming
    )
    changed_fields = [
        expr(f"IF(old.{name} <> new.{name}, '{name}', NULL)")
        for name in _CONTENT_FIELDS
    ]
    effect = (
        when(expr("old <=> new"), "none")
        .when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    return (
        ordered_versions.previous("previous", col("version"))
        .rows()
        .filter("seq IS NOT NULL")
        .withColumn("old", expr("IF(previous.is_live, previous, NULL)"))
        .withColumn("new", expr("IF(version.is_live, version, NULL)"))
        .select(
            "seq",
            "file_month",
            "tran_uid",
            effect.alias("effect"),
            concat_ws(",", *changed_fields).alias("changed_fields"),
            col("old.price").alias("old_price"),
            col("new.price").alias("new_price"),
        )
    )
