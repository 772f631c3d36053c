"""Estimate DataFrame sizes and available parallelism.

Size estimates only select between equivalent plans and never affect the results.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MIN_ROWS_SETTING = "spark.deedbook.hotKey.minRows"
MIN_BYTES_SETTING = "spark.deedbook.hotKey.minInputBytes"
BROADCAST_KEYS_SETTING = "spark.deedbook.broadcast.maxKeys"
_DEFAULTS = {
    MIN_ROWS_SETTING: 20_000,
    MIN_BYTES_SETTING: 512 << 10,
    BROADCAST_KEYS_SETTING: 2_000_000,
}

# From the smallest file size worth repartitioning up to the size of a full Parquet row group.
_REPARTITION_BYTES_RANGE = range(2 << 20, 128 << 20)
_BYTE_UNITS = "bkmgtp"


def get_int_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks in a large shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`, for which PySpark has no public API."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether `df` is small enough that one task is faster than launching an extra job."""
    return _estimated_bytes(df) < get_int_setting(df.sparkSession, MIN_BYTES_SETTING)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    )
    number, unit = re.match(r"(-?[0-9]+)([a-z]?)", threshold).groups()
    return _estimated_bytes(df) <= int(number) * 1024 ** _BYTE_UNITS.index(unit)


def broadcast_if_under_limit(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `row_count` is within the configured limit."""
    is_within_limit = row_count <= get_int_setting(
        df.sparkSession, BROADCAST_KEYS_SETTING
    )
    return broadcast(df) if is_within_limit else df


def repartition_single_file(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a medium-sized, single-file input before expensive per-row processing.

    Such a file is usually one Parquet row group, which only one task can read. Large inputs
    already have many splits and are returned unchanged.
    """
    if df.isStreaming or _estimated_bytes(df) not in _REPARTITION_BYTES_RANGE:
        return df
    if len(df.inputFiles()) != 1:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(parallelism, 64), partition_col)
