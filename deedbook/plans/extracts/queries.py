"""Predefined ingest and export jobs over a folder of input tables.

Jobs that write tables use `output`, which defaults to a new path in the shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from deedbook.functions.prices import total
from deedbook.operators.cleaning import Region, with_key
from deedbook.operators.parsing import QUARANTINE_COLUMNS
from deedbook.plans.extracts import accounting, export, ingest
from deedbook.plans.inputs import DEFAULT_DISTRICT
from deedbook.schema import SALE_FIELDS
from deedbook.sources.batches import TableSet
from deedbook.sources.tables import read_table


def _read_history_and_monthly_lines(spark: SparkSession, folder: str) -> DataFrame:
    history = read_table(spark, folder, "history_lines").withColumn(
        "feed", lit("history")
    )
    monthly = read_table(spark, folder, "monthly_lines").withColumn(
        "feed", lit("monthly")
    )
    return monthly.unionByName(history, allowMissingColumns=True)


def _read_stored_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, folder, "stored_properties"),
        read_table(spark, folder, "stored_transactions"),
    )


def ingest_historical(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the full extract into a typed table. Fields are unquoted but not cleaned."""
    tables = TableSet.at(spark, output, "history")
    ingest.ingest_extract(tables, read_table(spark, folder, "history_lines"))
    return tables.read("sales")


def ingest_monthly(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the monthly files into one typed table. Any file can be safely redelivered."""
    tables = TableSet.at(spark, output, "monthly")
    ingest.ingest_monthly_files(tables, read_table(spark, folder, "monthly_lines"))
    return tables.read("sales").select("seq", "file_month", *SALE_FIELDS)


def quarantine_bad_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the invalid lines from both feeds, and return them with the rejection reason."""
    tables = TableSet.at(spark, output, "quarantine")
    invalid_lines = accounting.find_unloadable_lines(
        _read_history_and_monthly_lines(spark, folder)
    )
    tables.save("check", quarantine=invalid_lines.select("feed", *QUARANTINE_COLUMNS))
    return tables.read("quarantine")


def load_line_accounting(
    spark: SparkSession, folder: str, district: str = DEFAULT_DISTRICT
) -> DataFrame:
    """Report each file's line outcomes for a district load, and whether it passes strict mode."""
    label = coalesce(col("file_month").cast("string"), "feed")
    lines = _read_history_and_monthly_lines(spark, folder).withColumn(
        "file_label", label
    )
    return accounting.count_lines_by_outcome(
        lines, Region(district=district), per="file_label"
    )


def split_extract_by_region(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Partition the full extract for regional loads, and return summary statistics per region."""
    tables = TableSet.at(spark, output, "regions")
    ingest.split_by_region(tables, read_table(spark, folder, "history_lines"))
    return (
        with_key(ingest.read_region(tables))
        .groupBy("county", "district")
        .agg(
            count("*").alias("sale_count"),
            count_distinct("property_key").alias("property_count"),
            total().alias("total_price"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def split_mixed_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Route mixed JSON documents into two tables, and return their union with a `kind` column."""
    tables = TableSet.at(spark, output, "routed")
    ingest.route_documents(tables, read_table(spark, folder, "mixed_lines"))
    properties, transactions = (
        tables.read(table).selectExpr("seq", f"'{kind}' AS kind", "* EXCEPT (seq)")
        for table, kind in (("properties", "property"), ("transactions", "transaction"))
    )
    return properties.unionByName(transactions, allowMissingColumns=True)


def export_property_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Export one JSON document per property with its transactions, and read the export back."""
    target = TableSet.at(spark, output, "documents")
    export.export_documents(target, *_read_stored_tables(spark, folder), page_size)
    return target.read("documents")


def export_store_as_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the store as a fully quoted extract that a historical load can read."""
    target = TableSet.at(spark, output, "extract")
    return export.export_extract(target, *_read_stored_tables(spark, folder))


def publish_sales_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the live sales with their addresses as one flat table, partitioned by year."""
    target = TableSet.at(spark, output, "published")
    export.publish_sales(target, *_read_stored_tables(spark, folder))
    return target.read("sales").select(*export.PUBLISHED_COLUMNS)
