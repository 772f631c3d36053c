"""Read and update a store held in external document collections through a Spark connector.

Collections have no atomic commit, so writes are idempotent instead: each document's `_id` is
prefixed with its run name, and a run appends only the missing documents. Retry an interrupted run
under the same name before starting any other run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, isnull, lit

from deedbook.operators.cleaning import with_key
from deedbook.operators.matching import filter_by_postcodes, build_postcode_manifest
from deedbook.operators.numbering import compute_high_water_marks, parse_id_numbers
from deedbook.operators.parsing import parse_region
from deedbook.operators.skew import prefilter_by_keys, salted_join
from deedbook.plans.loading import changes
from deedbook.plans.loading.jobs import ingest_parsed_lines
from deedbook.plans.loading.rules import LoadRules, LookupScope, NumberingStart
from deedbook.schema import field_type
from deedbook.sources.batches import MissingTableError
from deedbook.sources.documents import PROPERTY_JSON_FIELDS, TRANSACTION_JSON_FIELDS
from deedbook.sources.scratch import materialise
from deedbook.sources.store import PropertyStore
from deedbook.sources.tables import ExternalTable

# Maximum number of postcodes to push down to the connector as a filter.
_MAX_PUSHED_POSTCODES = 50_000
# Extra fields on a transaction document: its source line and its property's state at load time.
_LINEAGE_COLUMN_TYPES = {
    "seq": "BIGINT",
    "file_month": "DATE",
    "is_new": "BOOLEAN",
    "postcode": "STRING",
}


@dataclass(frozen=True)
class DocumentCollections:
    """The external collections. Each job documents whether it needs `counters` or `quarantine`."""

    properties: ExternalTable
    transactions: ExternalTable
    counters: ExternalTable | None = None
    quarantine: ExternalTable | None = None


def alias_as_json_fields(json_fields: dict[str, str]) -> list[Column]:
    return [col(column).alias(field) for column, field in json_fields.items()]


def _id(run: str, *id_columns: str) -> Column:
    return concat_ws("/", lit(run), *id_columns).alias("_id")


def _belongs_to_run(run: str) -> Column:
    return col("_id").startswith(f"{run}/")


def read_properties(
    spark: SparkSession, source: ExternalTable, predicate: Column | None = None
):
    """Read property documents and add property keys.

    `doc_id` gives the document order and is null for documents without that field.
    """
    fields_ddl = ", ".join(f"{field} STRING" for field in PROPERTY_JSON_FIELDS.values())
    documents = source.scan(
        spark, f"_id STRING, doc_id BIGINT, {fields_ddl}", predicate
    )
    select_exprs = [
        f"coalesce({field}, '') AS {column}"
        for column, field in PROPERTY_JSON_FIELDS.items()
    ]
    return with_key(documents.selectExpr("_id", "doc_id", *select_exprs))


def read_transactions(spark: SparkSession, source: ExternalTable) -> DataFrame:
    """Read transaction documents, including lineage columns for those written by an update."""
    fields_ddl = ", ".join(
        f"{field} {field_type(column)}"
        for column, field in TRANSACTION_JSON_FIELDS.items()
    )
    lineage_ddl = ", ".join(map(" ".join, _LINEAGE_COLUMN_TYPES.items()))
    documents = source.scan(spark, f"{fields_ddl}, {lineage_ddl}", may_be_new=True)
    return documents.toDF(*TRANSACTION_JSON_FIELDS, *_LINEAGE_COLUMN_TYPES)


def read_counters(
    spark: SparkSession, source: ExternalTable, may_be_new: bool = False
) -> DataFrame:
    """Read counter documents, which hold the outcode in `_id` and the last number in `value`.

    A connector that upserts keeps one document per outcode. File sources keep every version, so
    the maximum value is used.
    """
    documents = source.scan(spark, "_id STRING, value BIGINT", may_be_new=may_be_new)
    return documents.groupBy(col("_id").alias("outcode")).agg(
        F.max("value").alias("last_number")
    )


def _update_counters(target: ExternalTable, properties: DataFrame) -> None:
    saved_counters = read_counters(properties.sparkSession, target, may_be_new=True)
    updated_counters = (
        parse_id_numbers(properties)
        .groupBy("outcode")
        .agg(F.max("id_number").alias("value"))
        .join(saved_counters, "outcode", "left")
        .filter("value > coalesce(last_number, 0)")
    )
    target.append(materialise(updated_counters.selectExpr("outcode AS _id", "value")))


def _postcode_filter(source: ExternalTable, manifest: DataFrame) -> Column | None:
    """Build a postcode predicate to push down to a database, or None if it would not help.

    A file reader would compare every document with every listed postcode, whereas the downstream
    join selects the same documents with one lookup each.
    """
    if source.is_files():
        return None
    postcodes = [postcode for (postcode,) in manifest.take(_MAX_PUSHED_POSTCODES + 1)]
    if len(postcodes) > _MAX_PUSHED_POSTCODES:
        return None
    return col("Postcode").isin(postcodes) | isnull("Postcode")


def _read_candidates(
    source: ExternalTable, sales: DataFrame, sale_count: int, rules: LoadRules
) -> DataFrame:
    """Read the stored properties that may match the sales, scanning the source only once."""
    spark, pushdown_filter = sales.sparkSession, None
    if rules.lookup == LookupScope.POSTCODE:
        manifest = materialise(build_postcode_manifest(sales))
        pushdown_filter = _postcode_filter(source, manifest)
    candidates = read_properties(spark, source, pushdown_filter)
    candidates = materialise(
        prefilter_by_keys(candidates, sales, "property_key", sale_count)
    )
    if rules.lookup == LookupScope.POSTCODE:
        return filter_by_postcodes(candidates, manifest)
    return candidates.limit(0) if rules.lookup == LookupScope.NONE else candidates


def _compute_id_assignments(
    collections: DocumentCollections,
    run: str,
    sales: DataFrame,
    sale_count: int,
    rules: LoadRules,
    is_retry: bool,
) -> DataFrame:
    """Assign IDs as on a first attempt, but preserve any IDs that this run has already written.

    Counters are written last, so on a retry either they are unchanged since the first attempt or
    all new properties have already been written.
    """
    spark = sales.sparkSession
    is_current_run = _belongs_to_run(run)
    is_preexisting = ~is_current_run | isnull("_id")
    start_counters = read_counters(spark, collections.counters)
    if rules.number_after == NumberingStart.HIGH_MARK:
        start_counters = compute_high_water_marks(
            start_counters,
            read_properties(spark, collections.properties, is_preexisting),
        )
    candidates = _read_candidates(
        collections.properties, sales, sale_count, rules
    ).filter(is_preexisting)
    assignments = changes.assign_ids_to_keys(
        sales, candidates, materialise(start_counters), rules
    )
    if not is_retry:
        return assignments
    written_ids = read_properties(
        spark, collections.properties, is_current_run
    ).selectExpr("property_key", "property_id AS written_id")
    return assignments.join(written_ids, "property_key", "left").withColumn(
        "property_id", coalesce("written_id", "property_id")
    )


def update_collections(
    collections: DocumentCollections,
    run: str,
    lines: DataFrame,
    rules: LoadRules = LoadRules(),
) -> None:
    """Run a monthly update directly against external collections. All four are required."""
    if "/" in run:
        raise ValueError(f"the name of a run must not hold a slash: {run!r}")
    spark = lines.sparkSession
    sales, rejects = ingest_parsed_lines(parse_region(lines, rules.region), rules)
    stored_properties = read_properties(spark, collections.properties)
    last_id, is_retry = stored_properties.agg(
        F.max("doc_id"), count_if(_belongs_to_run(run)) > 0
    ).first()
    sales, sale_count, _ = changes.number_after(sales, last_id or 0, rules.file_by_file)
    assignments = materialise(
        _compute_id_assignments(collections, run, sales, sale_count, rules, is_retry)
    )

    new_properties = changes.property_rows(assignments)
    documents = new_properties.select(
        _id(run, "property_id"), "doc_id", *alias_as_json_fields(PROPERTY_JSON_FIELDS)
    )
    if is_retry:
        collections.properties.append_missing(documents, f"{run}/")
    else:
        collections.properties.append(documents)

    property_lookup = assignments.filter("property_id IS NOT NULL").select(
        "property_key", "property_id", "is_new", "postcode"
    )
    sales_without_postcode = sales.drop("postcode")
    transactions = salted_join(
        sales_without_postcode,
        property_lookup,
        ["property_key"],
        spread_by="seq",
        like=sales,
    )
    documents = transactions.select(
        _id(run, "seq"),
        *alias_as_json_fields(TRANSACTION_JSON_FIELDS),
        *_LINEAGE_COLUMN_TYPES,
    )
    collections.transactions.append_missing(documents, f"{run}/")

    quarantined = rejects.unionByName(
        changes.build_dropped_sales_quarantine(sales, assignments, rules)
    )
    collections.quarantine.append_missing(
        quarantined.select(_id(run, "seq"), "*"), f"{run}/"
    )
    _update_counters(collections.counters, new_properties)


def forward_batch(
    store: PropertyStore, batch: str, collections: DocumentCollections
) -> None:
    """Export a committed batch to external collections, and advance their counters if configured.

    Rows are read as of that batch, regardless of later table rewrites. The export is idempotent,
    and documents from different stores never share an `_id`.
    """
    snapshot = store.as_of(batch)
    if not snapshot.was_appended("transactions", batch):
        raise MissingTableError(f"batch {batch!r} appended no sales")
    run = f"{snapshot.identity()}/{batch}"
    for table, json_fields in (
        ("properties", PROPERTY_JSON_FIELDS),
        ("transactions", TRANSACTION_JSON_FIELDS),
    ):
        if snapshot.has(table, batch):
            columns = _id(run, "doc_id"), "doc_id", *alias_as_json_fields(json_fields)
            documents = snapshot.read(table, batch).select(*columns)
            getattr(collections, table).append_missing(documents, f"{run}/")
    if collections.counters and snapshot.has("properties", batch):
        _update_counters(collections.counters, snapshot.read("properties", batch))
