"""The landing zone for monthly files, and helpers for running streaming queries over it.

Files arrive once a month, so queries do not run continuously. Each run processes the available data
and stops; the next run resumes from the checkpoint.
"""

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedbook import schema
from deedbook.sources.batches import TableSet
from deedbook.sources.files import Folder
from deedbook.sources.scratch import materialise


class LostCheckpointError(RuntimeError):
    """The checkpoint is missing or does not match the stream that previously wrote the tables."""


class FileFeed:
    """A landing zone for monthly lines. Deliveries are atomic, so streams see no partial files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.folder.create_folder("arrived")

    def deliver(self, name: str, lines: DataFrame) -> None:
        """Land complete monthly files. Does nothing if `name` has already been delivered."""
        if not self.folder.exists(f"arrived/{name}"):
            temp_path = f"incoming/{uuid.uuid4().hex}"
            delivery = lines.select("seq", "file_month", "raw_line")
            delivery.write.parquet(f"{self.folder.path}/{temp_path}")
            self.folder.publish(temp_path, f"arrived/{name}")

    def lines(self) -> DataFrame:
        """Return the delivered lines as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema.MONTHLY_LINES_SCHEMA)
        return reader.option("recursiveFileLookup", "true").parquet(
            f"{self.folder.path}/arrived"
        )

    def replay(
        self, lines: DataFrame, job: Callable[[DataFrame], None], files_per_run: int
    ) -> None:
        """Replay historical monthly files in order, running `job` after every `files_per_run`."""
        months = sorted(
            month for (month,) in lines.select("file_month").distinct().collect()
        )
        for start in range(0, max(len(months), 1), files_per_run):
            run_months = months[start : start + files_per_run]
            name = f"from-{run_months[0]}" if run_months else "nothing"
            self.deliver(name, lines.filter(col("file_month").isin(run_months)))
            job(self.lines())


def _read_stream_id(tables: TableSet, job_name: str) -> str | None:
    """Return the streaming query ID from the job's checkpoint, or None if there is none."""
    metadata_path = f"checkpoints/{job_name}/metadata"
    return (
        json.loads(tables.folder.read_text(metadata_path))["id"]
        if tables.folder.exists(metadata_path)
        else None
    )


def _validate_checkpoint(tables: TableSet, job_name: str) -> None:
    """Raise if the job's committed batches were written from a different checkpoint.

    Starting from a new checkpoint would reprocess the whole feed and duplicate every line.
    """
    matches = map(
        re.compile(rf"{job_name}-([0-9a-f-]{{36}})-\d+").fullmatch,
        tables.last_commit().batches,
    )
    if {match[1] for match in matches if match} - {_read_stream_id(tables, job_name)}:
        raise LostCheckpointError(
            f"restore {tables.folder.path}/checkpoints/{job_name}, or write the stream to a new place"
        )


def for_each_batch(
    stream: DataFrame,
    tables: TableSet,
    job_name: str,
    write_batch: Callable[[str, DataFrame], None],
    output_mode: str = "append",
    reads_once: bool = False,
) -> None:
    """Run a stream over all new files, calling `write_batch` exactly once per micro-batch.

    `write_batch` receives the batch name to commit, made unique by including the query ID, and the
    micro-batch DataFrame. The DataFrame is materialised first unless `reads_once` is set.

    After a failure, Spark replays the last micro-batch with the same batch ID. If it was already
    committed, it is still evaluated against a noop sink, because that restores the streaming state.
    The checkpoint is stored under the same root as the tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{job_name}-{_read_stream_id(tables, job_name)}-{batch_id}"
        if tables.is_finished(batch_name):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(
                batch_name,
                batch_df if reads_once else materialise(batch_df, tables.spark),
            )

    _validate_checkpoint(tables, job_name)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", f"{tables.folder.path}/checkpoints/{job_name}"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
