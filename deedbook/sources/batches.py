"""Atomic multi-table writes backed by a commit log.

A job writes its tables to a new folder and then publishes a small commit file, a manifest of the
folders that now make up each table::

    <root>/batches/000002-2023-04-5f0c1e9a/<table>/part-*
    <root>/commits/000002.json

Readers use the latest commit, so a job that fails partway has no visible effect. Files are never
overwritten or deleted. Each root supports a single writer at a time.
"""

import copy
import json
import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedbook.sources.files import Folder
from deedbook.sources.scratch import new_unique_path

# Per-format options so that '', null, whitespace, quotes and line breaks survive a round trip.
_FORMAT_OPTIONS = {
    "csv": {
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "nullValue": "\ufdd0",  # A Unicode noncharacter, so it won't collide with real data.
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}
_IDENTITY = "identity"
_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9._-]+")
_BATCH_FOLDER_PATTERN = re.compile(r"(?P<number>[0-9]+)-(?P<name>.+)-[0-9a-f]{8}")
_COMMIT_FILE_PATTERN = re.compile(r"(?P<number>[0-9]+)\.json")


class UnfinishedBatchError(RuntimeError):
    """An earlier batch failed before committing and has not been rerun or abandoned."""


class MissingTableError(LookupError):
    """No committed batch has written the requested table."""


@dataclass(frozen=True)
class TablePart:
    """One data folder of a table. `superseded` lists partitions replaced by later writes."""

    batch: str
    path: str
    format: str
    schema: str
    partition_by: Sequence[str] = ()
    superseded: Sequence[str] = ()
    external: bool = False
    appended: bool = False


@dataclass
class Commit:
    """A manifest of committed batches, each table's parts, and metadata shared between jobs."""

    number: int = 0
    batches: list[str] = field(default_factory=list)
    tables: dict[str, list[TablePart]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class TableSet:
    """Versioned tables under one root, in any file format that Spark can write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        format: str = "parquet",
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.format = format
        self._options = options or {}
        self._pinned: int | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, label: str, format: str = "parquet"
    ):
        """Open the tables at `root`, defaulting to a new set in the shared checkpoint folder."""
        return cls(spark, root or new_unique_path(spark, label), format)

    def options(self, format: str) -> dict[str, str]:
        overrides = self._options if format == self.format else {}
        return {**_FORMAT_OPTIONS.get(format, {}), **overrides}

    def last_commit(self) -> Commit:
        matches = map(_COMMIT_FILE_PATTERN.fullmatch, self.folder.names("commits"))
        latest_version = max(
            (int(match["number"]) for match in matches if match), default=0
        )
        return self._commit(self._pinned or latest_version)

    def as_of(self, batch_name: str) -> "TableSet":
        """Return a snapshot of the tables as of the batch's first commit, for time-travel reads."""
        versions = range(self.last_commit().number + 1)
        version = bisect_left(
            versions, True, key=lambda n: batch_name in self._commit(n).batches
        )
        if version == len(versions):
            raise MissingTableError(
                f"{self.folder.path} holds no finished batch {batch_name!r}"
            )
        snapshot = copy.copy(self)
        snapshot._pinned = version
        return snapshot

    def identity(self) -> str:
        """Return the random ID assigned to this table set by its first batch."""
        return self.last_commit().notes.get(_IDENTITY, "")

    def _commit(self, version: int) -> Commit:
        if not version:
            return Commit()
        manifest = json.loads(self.folder.read_text(f"commits/{version:06d}.json"))
        tables = {
            name: [TablePart(**part) for part in parts]
            for name, parts in manifest["tables"].items()
        }
        return Commit(version, manifest["batches"], tables, manifest["notes"])

    def is_finished(self, batch_name: str) -> bool:
        return batch_name in self.last_commit().batches

    def unfinished_batch(self) -> str | None:
        """Return the name of the batch that has written files since the last commit, if any."""
        return self._started_after(self.last_commit())

    def _started_after(self, commit: Commit) -> str | None:
        matches = filter(
            None, map(_BATCH_FOLDER_PATTERN.fullmatch, self.folder.names("batches"))
        )
        return next(
            (m["name"] for m in matches if int(m["number"]) > commit.number), None
        )

    def abandon_unfinished(self) -> None:
        """Abort the uncommitted batch so that another one can start."""
        commit = self.last_commit()
        self.publish(replace(commit, number=commit.number + 1))

    def begin(self, name: str) -> "Batch":
        """Start a new batch or retry the uncommitted one."""
        if not _BATCH_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a batch name takes letters, digits, '.', '_' and '-': {name!r}"
            )
        commit = self.last_commit()
        unfinished = self._started_after(commit)
        if unfinished not in (None, name):
            raise UnfinishedBatchError(
                f"rerun or abandon batch {unfinished!r} before {name!r}"
            )
        return Batch(self, name, commit)

    def publish(self, commit: Commit) -> None:
        """Append the commit to the log. Fails if another writer has already used its number."""
        temp_path = f"commits/_draft-{uuid.uuid4().hex}"
        self.folder.create_text(temp_path, json.dumps(asdict(commit), indent=1))
        self.folder.publish(temp_path, f"commits/{commit.number:06d}.json")

    def save(self, name: str, **tables: DataFrame) -> None:
        """Overwrite the given tables in a single batch."""
        batch = self.begin(name)
        for table, df in tables.items():
            batch.replace(table, df)
        batch.commit()

    def has(self, table: str, batch_name: str | None = None) -> bool:
        return bool(self._parts(table, batch_name))

    def was_appended(self, table: str, batch_name: str) -> bool:
        """Return whether the batch appended to the table instead of overwriting it."""
        return any(part.appended for part in self._parts(table, batch_name))

    def paths(self, table: str) -> list[str]:
        """Return the table's current data folders, for tools that read the files directly."""
        return [self._locate(part) for part in self._parts(table)]

    def read(self, table: str, batch_name: str | None = None) -> DataFrame:
        """Read the table as of the last commit, optionally limited to the rows from one batch."""
        parts = self._parts(table, batch_name)
        if not parts:
            raise MissingTableError(
                f"{self.folder.path} holds no finished table {table!r}"
            )
        scan_groups = defaultdict(list)
        for part in parts:
            # Partition discovery needs one root per scan; unpartitioned folders can share a scan.
            scan_groups[
                part.path if part.partition_by else (part.format, part.schema)
            ].append(part)
        scans = map(self._scan, scan_groups.values())
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)

    def _parts(self, table: str, batch_name: str | None = None) -> list[TablePart]:
        parts = self.last_commit().tables.get(table, [])
        return [part for part in parts if batch_name in (None, part.batch)]

    def _locate(self, part: TablePart) -> str:
        return part.path if part.external else f"{self.folder.path}/{part.path}"

    def _scan(self, parts: list[TablePart]) -> DataFrame:
        first = parts[0]
        reader = self.spark.read.format(first.format).options(
            **self.options(first.format)
        )
        df = reader.schema(first.schema).load([self._locate(part) for part in parts])
        if first.superseded:
            df = df.filter(
                ~col(first.partition_by[0]).cast("string").isin(*first.superseded)
            )
        return df


class Batch:
    """A transaction on a `TableSet`. Its changes are not visible to readers until `commit`."""

    def __init__(self, tables: TableSet, name: str, previous_commit: Commit):
        self.name = name
        self.notes = previous_commit.notes
        self.notes.setdefault(_IDENTITY, uuid.uuid4().hex)
        self._tables = tables
        self._commit = replace(previous_commit, number=previous_commit.number + 1)
        self._folder = (
            f"batches/{self._commit.number:06d}-{name}-{uuid.uuid4().hex[:8]}"
        )
        self._waiting: list[tuple[DataFrame, TablePart]] = []

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        format: str | None = None,
    ) -> None:
        """Append `df` to the table, leaving existing rows untouched."""
        self._add(table, df, partition_by, format, appended=True)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        format: str | None = None,
    ) -> None:
        """Overwrite the table with `df`."""
        self._commit.tables[table] = []
        self._add(table, df, partition_by, format, appended=False)

    def _add(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        format: str | None,
        appended: bool,
    ) -> None:
        path = f"{self._folder}/{table}"
        format = format or self._tables.format
        schema_ddl = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
        part = TablePart(
            self.name, path, format, schema_ddl, partition_by, appended=appended
        )
        self._commit.tables.setdefault(table, []).append(part)
        self._waiting.append((df, part))

    def replace_partitions(
        self, table: str, df: DataFrame, partition_col: str, values: Sequence[object]
    ) -> None:
        """Overwrite the partitions where `partition_col` is in `values` with `df`."""
        self._commit.tables[table] = [
            replace(part, superseded=sorted({*part.superseded, *map(str, values)}))
            for part in self._commit.tables.get(table, [])
        ]
        self.append(table, df, [partition_col])

    def adopt(
        self, table: str, path: str, schema_ddl: str, format: str = "parquet"
    ) -> None:
        """Register existing files as the table's entire contents, without copying them."""
        path = Folder(self._tables.spark, path).full_path()
        self._commit.tables[table] = [
            TablePart(self.name, path, format, schema_ddl, external=True)
        ]

    def flush(self) -> None:
        """Run pending writes concurrently, so small ones use the cores large ones leave idle."""
        pending, self._waiting = self._waiting, []
        with ThreadPoolExecutor(max_workers=max(len(pending), 1)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self._tables.spark)(self._write), df, part
                )
                for df, part in pending
            ]
        for future in futures:
            future.result()

    def written(self, table: str) -> DataFrame:
        """Flush, then read back this batch's latest write to the table for downstream steps."""
        self.flush()
        return self._tables._scan(self._commit.tables[table][-1:])

    def commit(self) -> None:
        self.flush()
        if self.name not in self._commit.batches:
            self._commit.batches.append(self.name)
        self._tables.publish(self._commit)

    def _write(self, df: DataFrame, part: TablePart) -> None:
        writer = df.write.format(part.format).options(
            **self._tables.options(part.format)
        )
        writer.partitionBy(*part.partition_by).save(self._tables._locate(part))
