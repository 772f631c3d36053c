"""Parse raw lines into typed tables. Every line is either loaded or quarantined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from deedbook.operators.cleaning import Region, clean_sales
from deedbook.operators.parsing import (
    filter_accepted,
    parse_lines,
    filter_rejected,
    find_unparseable_lines,
)
from deedbook.sources.batches import TableSet
from deedbook.sources.documents import (
    PROPERTY_JSON_FIELDS,
    TRANSACTION_JSON_FIELDS,
    parse_mixed,
)
from deedbook.sources.scratch import materialise


def ingest_extract(tables: TableSet, lines: DataFrame) -> None:
    """Write `sales` and `quarantine` from a full extract, overwriting any previous load."""
    tables.save(
        "ingest",
        sales=filter_accepted(parse_lines(lines)),
        quarantine=find_unparseable_lines(lines),
    )


def ingest_monthly_files(tables: TableSet, lines: DataFrame) -> None:
    """Write `sales` and `quarantine` by month. A redelivered file overwrites only its partition."""
    months = [month for (month,) in lines.select("file_month").distinct().collect()]
    batch = tables.begin("ingest")
    batch.replace_partitions(
        "sales", filter_accepted(parse_lines(lines)), "file_month", months
    )
    unparseable = find_unparseable_lines(lines, *{"line_no"} & set(lines.columns))
    batch.replace_partitions("quarantine", unparseable, "file_month", months)
    batch.commit()


def _safe_folder_name(name: Column) -> Column:
    """Build a readable, portable folder name that preserves case and whitespace distinctions.

    The original names stay in the rows, because '' would be read back as null if it were used as
    a partition value.
    """
    slug = substring(regexp_replace(name, "[^A-Za-z0-9]+", "_"), 1, 40)
    return concat_ws("-", slug, F.hex(xxhash64(name)))


def split_by_region(tables: TableSet, lines: DataFrame) -> None:
    """Write the cleaned `sales` of an extract, partitioned by county and district."""
    partition_cols = {
        f"{level}_folder": _safe_folder_name(col(level))
        for level in ("county", "district")
    }
    sales = clean_sales(filter_accepted(parse_lines(lines))).withColumns(partition_cols)
    batch = tables.begin("split")
    # Rebalance to avoid small files while still letting Spark split a large region across tasks.
    batch.replace(
        "sales", sales.hint("rebalance", *partition_cols), list(partition_cols)
    )
    batch.replace("quarantine", find_unparseable_lines(lines))
    batch.commit()


def read_region(tables: TableSet, region: Region = Region()) -> DataFrame:
    """Read the sales that `split_by_region` wrote for a region, using partition pruning."""
    sales = tables.read("sales")
    for level, name in region.names().items():
        sales = sales.filter(col(f"{level}_folder") == _safe_folder_name(lit(name)))
    return sales.filter(region.holds_row()).drop("county_folder", "district_folder")


def route_documents(tables: TableSet, lines: DataFrame) -> None:
    """Route mixed JSON documents to `properties`, `transactions` or `quarantine`."""
    unrouted_line = when(isnull("kind"), col("raw_line"))
    documents = materialise(parse_mixed(lines).withColumn("raw_line", unrouted_line))
    tables.save(
        "route",
        properties=documents.filter("kind = 'property'").select(
            "seq", *PROPERTY_JSON_FIELDS
        ),
        transactions=documents.filter("kind = 'transaction'").select(
            "seq", *TRANSACTION_JSON_FIELDS
        ),
        quarantine=filter_rejected(documents),
    )
