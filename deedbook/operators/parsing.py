"""Parse raw extract lines into typed sales, recording a reason for each rejected line."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from deedbook.functions.csv_fields import (
    is_blank,
    is_well_formed,
    extract_price_field,
    split_line,
)
from deedbook.functions.prices import parse_price
from deedbook.operators.cleaning import Region, clean_and_key, with_column_no_pushdown
from deedbook.operators.sizing import repartition_single_file
from deedbook.schema import SALE_FIELDS

BLANK = "blank"
MALFORMED = "malformed"
BAD_PRICE = "bad_price"
SHORT_OUTCODE = "short_outcode"

QUARANTINE_COLUMNS = ("seq", "file_month", "reason", "raw_line")


def with_file_month(lines: DataFrame) -> DataFrame:
    """Add a null `file_month` column if the lines do not come from a monthly file."""
    if "file_month" in lines.columns:
        return lines
    return lines.withColumn("file_month", lit(None).cast("date"))


def _rejection_reason(is_malformed: Column, has_invalid_price: Column) -> Column:
    format_reason = when(is_blank(col("raw_line")), BLANK).otherwise(MALFORMED)
    return when(is_malformed, format_reason).when(has_invalid_price, BAD_PRICE)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line` into its 16 fields and add a rejection `reason`, null for accepted lines."""
    split_df = with_column_no_pushdown(
        repartition_single_file(lines, "seq"), "_fields", split_line(col("raw_line"))
    )
    # A separate step also splits the generated code, which is otherwise too large to JIT-compile.
    price = parse_price(col("_fields")[SALE_FIELDS.index("price")])
    field_exprs = [
        (
            name
            if name == "price"
            else f"""replace(get(_fields, {index}), '""', '"') AS {name}"""
        )
        for index, name in enumerate(SALE_FIELDS)
    ]
    return (
        with_column_no_pushdown(split_df, "price", price)
        .withColumn("reason", _rejection_reason(isnull("_fields"), isnull("price")))
        .selectExpr(*lines.columns, *field_exprs, "reason")
    )


def build_region_prefilter(region: Region) -> Column | None:
    """Build a cheap predicate that excludes most lines from other regions.

    It never excludes a line that `parse_region` should return.
    """
    line = col("raw_line")
    conditions = [
        line.contains(name.replace('"', '""')) for name in region.names().values()
    ]
    return reduce(and_, conditions) | ~is_well_formed(line) if conditions else None


def parse_region(lines: DataFrame, region: Region) -> DataFrame:
    """Parse, clean and key a region's lines, plus blank or malformed lines of unknown region."""
    if not region.names():
        return clean_and_key(parse_lines(lines))
    parsed_df = clean_and_key(parse_lines(lines.filter(build_region_prefilter(region))))
    should_keep = region.holds_row() | col("reason").isin(BLANK, MALFORMED)
    return (
        with_column_no_pushdown(parsed_df, "_is_wanted", should_keep)
        .filter("_is_wanted")
        .drop("_is_wanted")
    )


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "raw_line")


def filter_rejected(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rejected lines, unmodified, in the quarantine table schema."""
    return (
        with_file_month(parsed_df)
        .filter("reason IS NOT NULL")
        .select(*QUARANTINE_COLUMNS, *extra_cols)
    )


def find_unparseable_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the same rows as `filter_rejected(parse_lines(lines))` without splitting any line."""
    line = col("raw_line")
    reason = _rejection_reason(
        ~is_well_formed(line), parse_price(extract_price_field(line)).isNull()
    )
    return filter_rejected(lines.withColumn("reason", reason), *extra_cols)


def parse_keyed_sales(lines: DataFrame) -> DataFrame:
    """Parse the lines and return the accepted ones as cleaned, keyed sales."""
    return clean_and_key(filter_accepted(parse_lines(lines)))
