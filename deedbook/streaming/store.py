"""Streaming jobs that update the property store or enrich sales from it."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct, when

from deedbook.operators.cleaning import filter_valid_dates, with_key
from deedbook.operators.current import live_sales
from deedbook.operators.matching import select_preferred_properties
from deedbook.operators.ordering import group_and_sort
from deedbook.operators.parsing import parse_keyed_sales, parse_region
from deedbook.operators.skew import prefilter_by_keys, salted_join
from deedbook.plans.loading.jobs import (
    add_sales,
    prepare_for_load,
    split_valid_and_rejected,
)
from deedbook.plans.loading.rules import LoadRules
from deedbook.sources.batches import TableSet
from deedbook.sources.scratch import materialise
from deedbook.sources.store import PropertyStore
from deedbook.streaming.feed import for_each_batch

_PAST_SALE_COLUMNS = ("seq", "tran_uid", "sale_date", "price")


def keep_store_updated(
    lines: DataFrame, store: PropertyStore, rules: LoadRules = LoadRules()
) -> None:
    """Run a monthly update per micro-batch. IDs and addresses don't depend on how files are batched."""
    rules = replace(rules, file_by_file=True)

    def load_batch(batch_name: str, batch_df: DataFrame) -> None:
        valid_df, rejected_df = split_valid_and_rejected(batch_df, rules)
        add_sales(store, batch_name, valid_df, rules, rejected_df)

    parsed_df = prepare_for_load(parse_region(lines, rules.region), rules, store)
    for_each_batch(parsed_df, store, "update", load_batch)


def with_previous_prices(sales: DataFrame, past_sales: DataFrame) -> DataFrame:
    """Enrich each sale with its property's latest past sale from a strictly earlier date.

    This as-of join unions both sides and sorts them per property instead of joining row pairs. A
    new sale has a null `doc_id`, so it sorts before past sales on the same date. Both inputs are
    read several times.
    """
    matched_df = sales.filter("property_id IS NOT NULL")
    unmatched_df = sales.filter("property_id IS NULL")
    events = matched_df.unionByName(past_sales, allowMissingColumns=True)
    past_sale = when(isnotnull("doc_id"), struct("sale_date", "price"))
    return (
        group_and_sort(events, ["property_id"], ["sale_date", "doc_id", "seq"])
        .previous("previous", past_sale)
        .rows()
        .filter("doc_id IS NULL")
        .unionByName(unmatched_df, allowMissingColumns=True)
        .selectExpr(
            *sales.columns,
            "previous.sale_date AS previous_date",
            "previous.price AS previous_price",
            "price / previous.price AS price_factor",
        )
    )


def snapshot_store(
    tables: TableSet, properties: DataFrame, transactions: DataFrame
) -> None:
    """Save the two narrow lookup tables used by `enrich_with_previous_price`."""
    past_sales = live_sales(transactions).filter("property_id IS NOT NULL")
    tables.save(
        "snapshot",
        ids=select_preferred_properties(with_key(properties)).select(
            "property_key", "property_id"
        ),
        past_sales=past_sales.select("property_id", "sale_date", "doc_id", "price"),
    )


def enrich_with_previous_price(lines: DataFrame, tables: TableSet) -> None:
    """Append each sale with a valid date to `sales`, with its previous price from the snapshot."""

    def enrich_batch(batch_name: str, batch_df: DataFrame) -> None:
        row_count = batch_df.count()
        property_ids = prefilter_by_keys(
            tables.read("ids"), batch_df, "property_key", row_count
        )
        joined_df = salted_join(
            batch_df, property_ids, ["property_key"], "left", spread_by="seq"
        )
        sales_with_ids = materialise(
            joined_df.select(*_PAST_SALE_COLUMNS, "property_id")
        )
        past_sales = prefilter_by_keys(
            tables.read("past_sales"), sales_with_ids, "property_id", row_count
        )
        batch = tables.begin(batch_name)
        batch.append("sales", with_previous_prices(sales_with_ids, past_sales))
        batch.commit()

    sales = filter_valid_dates(parse_keyed_sales(lines)).select(
        *_PAST_SALE_COLUMNS, "property_key"
    )
    for_each_batch(sales, tables, "enrich", enrich_batch)
