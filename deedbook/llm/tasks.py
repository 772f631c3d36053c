"""Running array code inside Spark tasks, with bounded memory and scratch space."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, wraps
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import deedbook
from deedbook.sources.files import Folder
from deedbook.sources.scratch import new_unique_path, tidy_run

# Array code needs some tens of bytes for each byte of text that it works on at once.
BATCH_BYTES = 6 << 20
# Spark ends a batch only after the row that passes its limit, so the limit leaves room for that.
_TRANSFER_BYTES = BATCH_BYTES * 3 // 4
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_STEP_SETTINGS = {
    # Once a step's table is written, nothing reads its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows may hold long arrays, and a reader can take in a whole row group at once.
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    context = spark.sparkContext
    root = Path(deedbook.__file__).parent
    # A package that is no folder came in an archive, which Spark has passed on already.
    if context.applicationId in _shipped_app_ids or not root.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in root.rglob("*.py"):
            archive.write(module, module.relative_to(root.parent))
    folder = Folder(spark, new_unique_path(spark, "code"))
    folder.create_file("deedbook.zip", content.getvalue())
    context.addPyFile(f"{folder.full_path()}/deedbook.zip")
    _shipped_app_ids.add(context.applicationId)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that hold at most `size` bytes or a single row."""
    for batch in batches:
        if batch.nbytes > size and batch.num_rows > 1:
            half = batch.num_rows // 2
            yield from split_batches([batch.slice(0, half), batch.slice(half)], size)
        elif batch.num_rows:
            yield batch


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def _run_task(
    convert: Callable[[pa.RecordBatch], pa.RecordBatch],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield from map(convert, split_batches(batches))
    # A worker outlives its task, and would keep what Arrow and NumPy have freed while it waits.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _map_bounded_batches(
    frame: DataFrame,
    convert: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Convert the rows in batches that are already small when Spark sends them.

    A batch is held several times outside the executor's heap, and a slice keeps all of it alive.
    Spark reads its limit only when the frame runs, so the limit stays set in the session. One
    that the user has set is left as it is.
    """
    spark = frame.sparkSession
    ship_package(spark)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, str(_TRANSFER_BYTES))
    return frame.mapInArrow(partial(_run_task, convert), schema)


def map_batches(
    frame: DataFrame, function: Callable[[pa.RecordBatch], Sequence], columns: str
) -> DataFrame:
    """Replace each bounded batch of rows by the `columns` that the function makes of it."""
    schema = arrow_schema(columns)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(list(function(batch)), schema=schema)

    return _map_bounded_batches(frame, convert, columns)


def map_columns(
    frame: DataFrame,
    inputs: Sequence[str],
    function: Callable[..., Sequence],
    columns: str,
) -> DataFrame:
    """Replace the `inputs` by the `columns` that the function makes of them, row for row."""
    kept = frame.drop(*inputs).schema
    added = arrow_schema(columns)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = pa.record_batch(
            list(function(*batch.select(inputs).columns)), schema=added
        )
        arrays = batch.select(kept.names).columns + made.columns
        return pa.record_batch(arrays, names=kept.names + added.names)

    schema = StructType(kept.fields + StructType.fromDDL(columns).fields)
    return _map_bounded_batches(frame, convert, schema)


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in _STEP_SETTINGS}
    for name, value in _STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def runs_in_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator that writes intermediate tables run at once and leave only its result.

    The result is a table in the shared checkpoint folder, so it outlives any executor.
    """

    @wraps(operator)
    def run(frame: DataFrame, *arguments, **options) -> DataFrame:
        spark = frame.sparkSession
        path = new_unique_path(spark, operator.__name__.strip("_"))
        with _apply_step_settings(spark), tidy_run(spark):
            result = operator(frame, *arguments, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
