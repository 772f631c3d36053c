"""Read text files into DataFrames with one row per line, numbered in source order."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    make_date,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    right,
    unhex,
    when,
)

from deedbook import schema
from deedbook.functions.dates import to_month_index
from deedbook.operators import sizing
from deedbook.operators.ordering import group_and_sort
from deedbook.sources.scratch import materialise

MONTH_NAMES = (
    """january february march april may june july august september october november
    december""".split()
)
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
# Matches the last month in a path, e.g. `sales-2023-04.csv`, `2023_04/part-0.txt` or
# `april_2023.txt`.
_MONTH_IN_PATH_PATTERN = (
    rf".*(?<![0-9a-z])({_YEAR_PATTERN}[-_](?:0[1-9]|1[0-2])|(?:{'|'.join(MONTH_NAMES)})[-_ ]?{_YEAR_PATTERN})"
    r"(?![0-9a-z])"
)
_LINE_NUMBERS_PER_MONTH = 10**13


class UnknownMonthError(ValueError):
    """The month of a monthly file cannot be parsed from its path."""


def _parse_month_from_path(path_col: str) -> Column:
    normalised_path = lower(replace(path_col, lit("%20"), lit(" ")))
    year_month = regexp_extract(normalised_path, _MONTH_IN_PATH_PATTERN, 1)
    month_from_name = array_position(
        lit(MONTH_NAMES), regexp_extract(year_month, "[a-z]+", 0)
    )
    month = when(month_from_name > 0, month_from_name).otherwise(
        right(year_month, lit(2)).try_cast("int")
    )
    return make_date(
        regexp_extract(year_month, _YEAR_PATTERN, 0).try_cast("int"), month, lit(1)
    )


def _read_lines_by_split(
    spark: SparkSession, path: str | list[str], wanted: Column | None
) -> DataFrame:
    """Read the lines matching `wanted`, collapsing the rest into one row per input split.

    That row has a null `raw_line` and the number of filtered-out lines in `_lines`. Each split is
    read by a single task, so `_id` is consecutive within it.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(
            col("value").alias("raw_line"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("_start"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    if wanted is None:
        return lines.withColumn("_lines", lit(1))
    return (
        lines.withColumn("raw_line", when(wanted, col("raw_line")))
        .groupBy("file", "_start", "raw_line", when(isnotnull("raw_line"), col("_id")))
        .agg(F.max("_id").alias("_id"), count("*").alias("_lines"))
        .select(*lines.columns, "_lines")
    )


def _read_numbered_lines(
    spark: SparkSession,
    path: str | list[str],
    wanted: Column | None,
    month: Column | None,
) -> DataFrame:
    """Read lines with a `line_no` that runs across each `file_month`'s files in path order.

    Offsets derived from per-split line counts give exact line numbers without sorting the lines.
    """
    lines = materialise(_read_lines_by_split(spark, path, wanted))
    splits = materialise(
        lines.groupBy("file", "_start")
        .agg(F.sum("_lines").alias("_lines"), F.max("_id").alias("_last_id"))
        .withColumn("file_month", lit(month).cast("date"))
    )
    if month is not None and (
        undated_split := splits.filter("file_month IS NULL").first()
    ):
        raise UnknownMonthError(
            f"the path {undated_split.file} names no month and year"
        )
    split_key = unhex(md5(concat_ws(" ", "file", "_start"))).alias("_split")
    offsets = (
        group_and_sort(splits, ["file_month"], ["file", "_start"])
        .running_total("_last_line", col("_lines"))
        .rows()
        .select(split_key, "file_month", expr("_last_line - _last_id AS _offset"))
    )
    keyed_lines = lines.filter("raw_line IS NOT NULL").select("*", split_key)
    return keyed_lines.join(
        sizing.broadcast_if_under_limit(offsets, splits.count()), "_split"
    ).selectExpr("file_month", "_id + _offset AS line_no", "raw_line")


def read_text_lines(
    spark: SparkSession, path: str | list[str], wanted: Column | None = None
) -> DataFrame:
    """Read plain or compressed text files as `seq` and `raw_line`, independent of input splits.

    `wanted` is a predicate on `raw_line`. Lines that fail it still count towards the numbering but
    are never persisted.
    """
    return _read_numbered_lines(spark, path, wanted, None).selectExpr(
        "line_no AS seq", "raw_line"
    )


def read_monthly_files(
    spark: SparkSession,
    path: str | list[str],
    month: date | None = None,
    wanted: Column | None = None,
) -> DataFrame:
    """Like `read_text_lines`, with each line's `file_month` and its `line_no` within that month.

    Unless `month` is given, it is parsed from each path. `seq` is derived from the month and line
    number, so it is stable regardless of which other months are read at the same time.
    """
    file_month = (
        _parse_month_from_path("file") if month is None else lit(month.replace(day=1))
    )
    seq = to_month_index("file_month").cast("bigint") * _LINE_NUMBERS_PER_MONTH + col(
        "line_no"
    )
    return _read_numbered_lines(spark, path, wanted, file_month).select(
        seq.alias("seq"), "*"
    )


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    format: str = "text",
    monthly: bool = False,
    month: date | None = None,
    wanted: Column | None = None,
) -> DataFrame:
    """Read lines from text files, or from a table in another format that already has `seq`."""
    if format == "text" and (monthly or month):
        return read_monthly_files(spark, path, month, wanted)
    if format == "text":
        return read_text_lines(spark, path, wanted)
    schema_ddl = (
        schema.MONTHLY_LINES_SCHEMA if monthly and not month else schema.LINES_SCHEMA
    )
    lines = spark.read.format(format).schema(schema_ddl).load(path)
    if month:
        lines = lines.withColumn("file_month", lit(month.replace(day=1)))
    return lines if wanted is None else lines.filter(wanted)
