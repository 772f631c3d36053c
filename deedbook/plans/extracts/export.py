"""Export the store for downstream systems and analysts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct, when

from deedbook.functions.csv_fields import to_quoted_line
from deedbook.functions.dates import sale_date
from deedbook.operators.current import (
    get_current_properties,
    current_transactions,
    filter_live_sales,
    with_addresses,
)
from deedbook.operators.grouping import with_page_number, collect_ordered_list
from deedbook.operators.skew import salted_join
from deedbook.schema import ADDRESS_FIELDS, TRANSACTION_FIELDS
from deedbook.sources.batches import TableSet
from deedbook.sources.scratch import materialise

PUBLISHED_COLUMNS = (
    "tran_uid",
    "property_id",
    "price",
    "sale_date",
    "sale_year",
    "ptype",
    "old_new",
    "duration",
    "ppd_cat",
    *ADDRESS_FIELDS,
    "outcode",
    "has_property",
)


def build_property_documents(
    properties: DataFrame, transactions: DataFrame, page_size: int | None = None
) -> DataFrame:
    """Build one document per property, with its transactions nested in insertion order.

    A document is a single row, so it must fit in one task. If `page_size` is set, a property with
    more transactions is split into several documents, numbered by `page` and built in parallel.
    """
    addresses = get_current_properties(properties).select(
        "property_id", *ADDRESS_FIELDS
    )
    transaction_list = collect_ordered_list(
        struct(*TRANSACTION_FIELDS), "doc_id"
    ).alias("transactions")
    if not page_size:
        nested = transactions.groupBy("property_id").agg(transaction_list)
        documents = addresses.join(nested, "property_id", "left")
        return documents.withColumn("transactions", coalesce("transactions", array()))
    addresses = materialise(addresses)
    paginated = with_page_number(transactions, ["property_id"], ["doc_id"], page_size)
    pages = paginated.groupBy("property_id", "page").agg(transaction_list)
    sold = salted_join(
        pages, addresses, ["property_id"], spread_by="page", like=transactions
    )
    sold_ids = transactions.select("property_id").distinct()
    unsold = addresses.join(sold_ids, "property_id", "left_anti")
    return unsold.selectExpr("*", "1L AS page", "array() AS transactions").unionByName(
        sold
    )


def export_documents(
    target: TableSet,
    properties: DataFrame,
    transactions: DataFrame,
    page_size: int | None = None,
) -> None:
    """Write `documents` as JSON Lines, and transactions with no matching property as `orphans`."""
    property_ids = properties.select("property_id").distinct()
    orphans = salted_join(
        transactions, property_ids, ["property_id"], "left_anti", spread_by="doc_id"
    )
    documents = build_property_documents(properties, transactions, page_size)
    batch = target.begin("export")
    batch.replace("documents", documents, format="json")
    batch.replace("orphans", orphans, format="json")
    batch.commit()


def export_extract(
    target: TableSet, properties: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Write each transaction as a CSV line in `extract`, and return the lines with their `doc_id`.

    The files preserve insertion order, so corrections still follow the records they correct.
    """
    enriched = with_addresses(transactions, properties)
    lines = materialise(enriched.select("doc_id", to_quoted_line().alias("raw_line")))
    batch = target.begin("export")
    batch.replace("extract", lines.orderBy("doc_id").select("raw_line"), format="text")
    batch.commit()
    return lines


def publish_sales(
    target: TableSet, properties: DataFrame, transactions: DataFrame
) -> None:
    """Overwrite the flat `sales` table, partitioned by year, and the rejected sales in `set_aside`."""
    current = materialise(
        current_transactions(transactions).filter("record_stat <> 'D'")
    )
    sales = with_addresses(filter_live_sales(current), properties, like=current)
    reject_reason = when(sale_date().isNull(), "undated").when(
        col("price") < 1, "unpriced"
    )
    batch = target.begin("publish")
    # Rebalance to avoid small files while still letting Spark split a large year across tasks.
    rebalanced = sales.select(*PUBLISHED_COLUMNS).hint("rebalance", "sale_year")
    batch.replace("sales", rebalanced, ["sale_year"])
    batch.replace(
        "set_aside",
        current.withColumn("reason", reject_reason).filter("reason IS NOT NULL"),
    )
    batch.commit()
