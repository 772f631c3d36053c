"""Read input tables from a folder of Parquet tables or any other Spark data source."""

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from deedbook import schema
from deedbook.sources.batches import TableSet

TABLE_SCHEMAS = {
    "sale_records": schema.SALES_SCHEMA,
    "history_lines": schema.LINES_SCHEMA,
    "monthly_lines": schema.MONTHLY_LINES_SCHEMA,
    "staged_lines": schema.LINES_SCHEMA,
    "mixed_lines": schema.LINES_SCHEMA,
    "stored_properties": schema.PROPERTIES_SCHEMA,
    "stored_transactions": schema.TRANSACTIONS_SCHEMA,
    "id_counters": schema.COUNTERS_SCHEMA,
    "reviewed_pairs": schema.REVIEWS_SCHEMA,
}
# Maps the input tables that make up a store to their table names in the store.
STORE_TABLES = {
    "stored_properties": "properties",
    "stored_transactions": "transactions",
    "id_counters": "counters",
}
_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "xml")


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the `TABLE_SCHEMAS` tables from `<folder>/<name>.parquet`.

    `folder` may also be a store root, so that reports can run directly against a store.
    """
    schema_ddl = TABLE_SCHEMAS[name]
    if name in STORE_TABLES and (store := TableSet(spark, folder)).has(
        STORE_TABLES[name]
    ):
        return store.read(STORE_TABLES[name]).select(
            *empty_table(spark, schema_ddl).columns
        )
    return spark.read.schema(schema_ddl).parquet(table_path(folder, name))


def empty_table(spark: SparkSession, schema_ddl: str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS STRUCT<{schema_ddl}>) AS row) LIMIT 0"
    )


@dataclass(frozen=True)
class ExternalTable:
    """A table accessed through a Spark connector, such as a document database or a JDBC source.

    `options` are passed to the connector as is and excluded from the repr, as they may contain
    secrets.
    """

    format: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def is_files(self) -> bool:
        """Return whether the source is file-based, and so has no index for lookups."""
        return self.format.lower() in _FILE_FORMATS

    def scan(
        self,
        spark: SparkSession,
        schema_ddl: str,
        predicate: Column | None = None,
        may_be_new: bool = False,
    ) -> DataFrame:
        """Read with an explicit schema. Spark pushes `predicate` down if the source supports it.

        A missing path raises an error unless `may_be_new` is set, in which case it reads as empty.
        """
        try:
            df = (
                spark.read.format(self.format)
                .options(**self.options)
                .schema(schema_ddl)
                .load()
            )
        except AnalysisException as error:
            if not may_be_new or error.getCondition() != "PATH_NOT_FOUND":
                raise
            df = empty_table(spark, schema_ddl)
        return df if predicate is None else df.filter(predicate)

    def append(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()

    def append_missing(self, documents: DataFrame, id_prefix: str) -> None:
        """Append documents whose `_id` doesn't exist yet. All IDs must start with `id_prefix`."""
        has_prefix = col("_id").startswith(id_prefix)
        existing_ids = self.scan(
            documents.sparkSession, "_id STRING", has_prefix, may_be_new=True
        )
        self.append(documents.join(existing_ids, "_id", "left_anti"))
