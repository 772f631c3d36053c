"""Dry-run validation that reports the outcome of each input line without loading it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, when

from deedbook.functions.keys import has_usable_outcode
from deedbook.functions.prices import total
from deedbook.operators.cleaning import Region, clean_and_key, with_column_no_pushdown
from deedbook.operators.parsing import (
    BAD_PRICE,
    BLANK,
    MALFORMED,
    SHORT_OUTCODE,
    parse_lines,
)

OTHER_REGION = "other_region"
LOADABLE = "loadable"


def find_unloadable_lines(lines: DataFrame) -> DataFrame:
    """Return lines that cannot be loaded as a new property's sale, with the first failure `reason`."""
    reason = coalesce("reason", when(~has_usable_outcode(), SHORT_OUTCODE))
    validated = clean_and_key(parse_lines(lines)).select(
        *lines.columns, reason.alias("reason")
    )
    return validated.filter("reason IS NOT NULL")


def count_lines_by_outcome(lines: DataFrame, region: Region, per: str) -> DataFrame:
    """Count lines by outcome for each file in column `per`, using the same check order as a load."""
    outcome = (
        when(col("reason").isin(BLANK, MALFORMED), MALFORMED)
        .when(~region.holds_row(), OTHER_REGION)
        .when(col("reason") == BAD_PRICE, BAD_PRICE)
        .when(~has_usable_outcode(), SHORT_OUTCODE)
        .otherwise(LOADABLE)
    )
    outcomes = (MALFORMED, OTHER_REGION, BAD_PRICE, SHORT_OUTCODE, LOADABLE)
    return (
        with_column_no_pushdown(clean_and_key(parse_lines(lines)), "fate", outcome)
        .groupBy(per)
        .agg(
            count("*").alias("line_count"),
            *(count_if(col("fate") == name).alias(name) for name in outcomes),
            total(when(col("fate") == LOADABLE, col("price"))).alias("loadable_price"),
        )
        .withColumn("passes_strict", col(MALFORMED) + col(BAD_PRICE) == 0)
    )
