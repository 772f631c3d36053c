"""The property store: properties, their transactions and the ID counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from deedbook import schema
from deedbook.sources.batches import TableSet
from deedbook.sources.tables import STORE_TABLES, TABLE_SCHEMAS, empty_table, table_path

LAST_DOC_ID = "last_doc_id"
STANDARD_KEYS = "standard_keys"
_INITIAL_BATCH_NAME = "starting-store"


class PropertyStore(TableSet):
    """Three related tables that are updated atomically. A new store reads as empty.

    `doc_id` reflects insertion order. Loads also record row lineage (`seq`, `file_month`),
    key-to-ID mappings (`assignments`) and rejected rows (`quarantine`).
    """

    def properties(self) -> DataFrame:
        return self._or_empty("properties", schema.PROPERTIES_SCHEMA)

    def transactions(self) -> DataFrame:
        return self._or_empty("transactions", schema.TRANSACTIONS_SCHEMA)

    def counters(self) -> DataFrame:
        """Return the last ID number issued for each outcode."""
        return self._or_empty("counters", schema.COUNTERS_SCHEMA)

    def _or_empty(self, table: str, schema_ddl: str) -> DataFrame:
        return (
            self.read(table) if self.has(table) else empty_table(self.spark, schema_ddl)
        )

    def has_standard_keys(self) -> bool:
        """Return whether the store holds standardised addresses and matches sales on them."""
        return self.last_commit().notes.get(STANDARD_KEYS, False)

    def last_doc_id(self) -> int:
        """Return the `doc_id` high-water mark, scanning only if it isn't in the commit metadata."""
        commit = self.last_commit()
        if LAST_DOC_ID in commit.notes or not commit.tables:
            return commit.notes.get(LAST_DOC_ID, 0)
        doc_ids = (
            self.properties()
            .select("doc_id")
            .union(self.transactions().select("doc_id"))
        )
        max_row = doc_ids.dropna().orderBy(desc("doc_id")).first()
        return max_row.doc_id if max_row else 0

    def start_from(
        self,
        properties: DataFrame,
        transactions: DataFrame,
        counters: DataFrame,
        **extra_tables: DataFrame,
    ) -> "PropertyStore":
        """Initialise an empty store with a copy of the given tables."""
        if self._awaits_start():
            tables = {
                "properties": properties,
                "transactions": transactions,
                "counters": counters,
            }
            self.save(_INITIAL_BATCH_NAME, **tables, **extra_tables)
        return self

    def start_in_place(self, folder: str) -> "PropertyStore":
        """Initialise an empty store by referencing the tables in `folder`, never modifying them."""
        if self._awaits_start():
            batch = self.begin(_INITIAL_BATCH_NAME)
            for source, table in STORE_TABLES.items():
                batch.adopt(table, table_path(folder, source), TABLE_SCHEMAS[source])
            batch.commit()
        return self

    def _awaits_start(self) -> bool:
        batches = self.last_commit().batches
        if batches and _INITIAL_BATCH_NAME not in batches:
            raise ValueError(f"{self.folder.path} already holds a store")
        return not batches


def open_overlay_store(
    spark: SparkSession, folder: str, output: str | None
) -> PropertyStore:
    """Open a store that reads its base tables from `folder` and writes its changes to `output`."""
    return PropertyStore.at(spark, output, "store").start_in_place(folder)
