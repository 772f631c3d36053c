"""Intermediate tables in the cluster's shared checkpoint folder.

They survive executor loss, so a failure reruns a few tasks instead of the whole lineage. A returned
DataFrame may still read from them, so they are only cleaned up when written inside `tidy_run`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from deedbook.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# One entry per active `tidy_run`, listing the scratch paths to delete when it exits.
_scratch_path_stack: list[list[str]] = []


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deedbook-"))
    return sc.getCheckpointDir()


def new_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/deedbook/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new scratch path, registered for cleanup by the enclosing `tidy_run`, if any."""
    path = new_unique_path(spark, "step")
    if _scratch_path_stack:
        _scratch_path_stack[-1].append(path)
    return path


def materialise(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back, using `spark` if given.

    Unlike a cache, the scan gets column pruning, predicate pushdown and accurate size statistics.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def tidy_run(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this process wrote inside the block.

    Stores, exports and other outputs are retained. DataFrames built inside the block must not be
    used after it exits.
    """
    _scratch_path_stack.append([])
    try:
        yield
    finally:
        for path in _scratch_path_stack.pop():
            Folder(spark, path).remove()
