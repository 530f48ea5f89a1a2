"""A versioned store of Parquet tables with atomic multi-table commits.

Spark overwrites one table at a time, and not atomically. Jobs therefore write each table to a new folder under
``data/``, then commit a small manifest under ``versions/`` that lists every table's folders. Readers start from the
latest manifest and see a consistent snapshot of all tables. Committed files are immutable, so any earlier
version can be restored until :meth:`Warehouse.free_replaced` expires it.
"""

import json
import re
import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    map_values,
    substring_index,
)
from pyspark.sql.types import StructType

from curul.functions.columns import quoted_column
from curul.sources.folders import Folder, OwnFolder
from curul.sources.scratch import create_scratch_folder

PARALLEL_WRITES = 8
# Maximum length of the table name prefix that makes data folders recognizable when browsing.
LABEL_LENGTH = 64
# Partition value for unpartitioned writes.
NO_PARTITION = ""

_PARTITION_COLUMN = "_partition"
_COMMIT_LOCK = threading.Lock()
# Folders written by this process's completed drafts, keyed by warehouse path. Cleanup never deletes any others.
_OWN_FOLDERS: defaultdict[str, set[OwnFolder]] = defaultdict(set)


class ConcurrentChange(Exception):
    """Raised when two jobs write the same table concurrently. The later commit is rejected."""


@dataclass(frozen=True)
class TableFiles:
    """A table's storage metadata: its schema and a mapping from data folder to partition value."""

    schema: dict
    folders: dict[str, str]

    def only(self, partitions: Collection[str]) -> "TableFiles":
        """Return a copy pruned to the given partitions."""
        return TableFiles(
            self.schema,
            {
                folder: value
                for folder, value in self.folders.items()
                if value in partitions
            },
        )


@dataclass(frozen=True, eq=False)
class Version(Mapping[str, DataFrame]):
    """A point-in-time snapshot of the published tables, keyed by name. Version 0 is the empty warehouse.

    ``notes`` holds the commit metadata; ``batches`` holds the last committed batch ID of each stream.
    """

    warehouse: "Warehouse"
    number: int = 0
    files: dict[str, TableFiles] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.warehouse.load(self.files[name])

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def changed_since(self, base: "Version") -> list[str]:
        """Return the names of the tables added, modified or dropped since the ``base`` version."""
        return sorted(
            name
            for name in {*self, *base}
            if self.files.get(name) != base.files.get(name)
        )

    def verify(self) -> None:
        """Raise ``FileNotFoundError`` if this version has expired or any of its data folders is missing."""
        if self.number < self.warehouse.oldest_offered():
            raise FileNotFoundError(
                f"version {self.number} of {self.warehouse.folder.path} was retired"
            )
        for name, files in self.files.items():
            for folder in files.folders:
                if not self.warehouse.folder.exists(folder):
                    raise FileNotFoundError(
                        f"version {self.number} of table {name} has lost {folder}"
                    )


class Warehouse:
    """Versioned tables under one root folder. Defaults to temporary scratch storage if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or create_scratch_folder(spark))
        self._newest = 0

    def current(self) -> Version:
        """Return the latest version. Reuse it for consistent reads across multiple tables."""
        # Streams commit too many versions to list. Numbers are contiguous, so use exponential search for the latest.
        latest, step = self._newest, 1
        while step:
            if self.folder.exists(_version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._newest = latest
        return self.version(latest)

    def version(self, number: int) -> Version:
        """Load the given version from its manifest."""
        if number == 0:
            return Version(self)
        if not self.folder.exists(_version_file(number)):
            raise FileNotFoundError(f"{self.folder.path} has no version {number}")
        manifest = json.loads(self.folder.read_text(_version_file(number)))
        files = {
            name: TableFiles(**table) for name, table in manifest["tables"].items()
        }
        return Version(self, number, files, manifest["notes"], manifest["batches"])

    def read(self, name: str) -> DataFrame:
        """Read a table at the latest version."""
        return self.current()[name]

    def load(self, files: TableFiles) -> DataFrame:
        """Read the given data folders using their stored schema."""
        paths = [self.folder.path_of(folder) for folder in files.folders]
        return self.spark.read.schema(StructType.fromJson(files.schema)).parquet(*paths)

    def draft(self) -> "Draft":
        """Start a transaction, to be used as a context manager."""
        return Draft(self)

    def publish(self, tables: Mapping[str, DataFrame]) -> Version:
        """Atomically overwrite the given tables, leaving all others unchanged."""
        with self.draft() as draft:
            for name, df in tables.items():
                draft.write(name, df)
        return draft.published

    def commit(
        self,
        base: Version,
        changes: Mapping[str, TableFiles | None],
        notes: Mapping[str, Any],
        batches: Mapping[str, int],
    ) -> Version:
        """Commit the tables written since ``base`` and drop those mapped to None. Other tables are unchanged."""

        def apply_changes(current: Version) -> tuple[dict, dict, dict]:
            conflicts = [
                name for name in current.changed_since(base) if name in changes
            ]
            if conflicts:
                raise ConcurrentChange(
                    f"another job published {conflicts} while this one was writing them"
                )
            tables = {
                name: files
                for name, files in {**current.files, **changes}.items()
                if files is not None
            }
            return tables, dict(notes), {**current.batches, **batches}

        return self._advance(apply_changes)

    def revert(
        self, snapshot: Version, names: Collection[str] | None = None, **notes: Any
    ) -> Version:
        """Restore the named tables (default: all) to ``snapshot``, dropping any absent from it. No data is copied."""
        snapshot.verify()
        notes = {"restored_version": snapshot.number, **notes}

        def restore_tables(current: Version) -> tuple[dict, dict, dict]:
            if names is None:
                return snapshot.files, notes, snapshot.batches
            unchanged = {
                name: files
                for name, files in current.files.items()
                if name not in names
            }
            return (
                {
                    **unchanged,
                    **{
                        name: snapshot.files[name] for name in names if name in snapshot
                    },
                },
                notes,
                current.batches,
            )

        return self._advance(restore_tables)

    def obsolete_folders(self, kept_versions: int) -> DataFrame:
        """Return each ``folder`` unreferenced by the latest versions, with the ``last_version`` that referenced it."""
        schema = "tables map<string, struct<folders: map<string, string>>>"
        manifests_df = self.spark.read.schema(schema).json(
            self.folder.path_of("versions")
        )
        version_col = (
            substring_index("_metadata.file_name", ".", 1).cast("int").alias("version")
        )
        return (
            manifests_df.select(
                version_col, explode(map_values("tables")).alias("table")
            )
            .select("version", explode(map_keys("table.folders")).alias("folder"))
            .groupBy("folder")
            .agg(F.max("version").alias("last_version"))
            .filter(
                col("last_version")
                <= manifests_df.select(F.max(version_col)).scalar()
                - max(kept_versions, 1)
            )
        )

    def oldest_offered(self) -> int:
        """Return the oldest version number that has not expired."""
        return max(map(int, self.folder.names_in("retired_before")), default=0)

    def free_replaced(self, kept_versions: int = 2) -> list[str]:
        """Expire all but the latest ``kept_versions`` versions, delete unreferenced folders and return their names.

        Only folders written by this process are deleted, so long-running batch or streaming applications reclaim their
        own storage; :meth:`obsolete_folders` lists folders left by earlier runs. Open drafts are not affected.
        Versions are expired before any deletion, so an interruption never leaves a retained version with missing data.
        """
        owned_folders = _OWN_FOLDERS[self.folder.path]
        with _COMMIT_LOCK:
            candidates = list(owned_folders)
            latest = self.current().number
            oldest = max(latest - max(kept_versions, 1) + 1, self.oldest_offered())
            if oldest > self.oldest_offered():
                self.folder.create_text(f"retired_before/{oldest}", "")
        tables = (
            files
            for number in range(oldest, latest + 1)
            for files in self.version(number).files.values()
        )
        referenced = {
            folder.partition(f"/{_PARTITION_COLUMN}=")[0]
            for files in tables
            for folder in files.folders
        }
        unreferenced = [
            folder for folder in candidates if folder.name not in referenced
        ]
        for folder in unreferenced:
            folder.remove()
            owned_folders.discard(folder)
        return sorted(folder.name for folder in unreferenced)

    def _advance(
        self, update_fn: Callable[[Version], tuple[dict, dict, dict]]
    ) -> Version:
        with _COMMIT_LOCK:
            while True:
                current = self.current()
                new_version = Version(self, current.number + 1, *update_fn(current))
                tables = {
                    name: asdict(files) for name, files in new_version.files.items()
                }
                manifest = {
                    "notes": new_version.notes,
                    "batches": new_version.batches,
                    "tables": tables,
                }
                try:
                    self.folder.create_text(
                        _version_file(new_version.number), json.dumps(manifest)
                    )
                except FileExistsError:
                    continue
                return new_version


class Draft(Mapping[str, DataFrame]):
    """A transaction, invisible to readers until committed. The ``with`` block commits on exit or rolls back on error.

    Writes start immediately and run concurrently. Reading a table from the draft blocks until its write completes and
    returns the staged rows, or the base version's rows if the draft has not modified that table.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.base = warehouse.current()
        self.notes: dict[str, Any] = {}
        self.batches: dict[str, int] = {}
        self.published = self.base
        self._pool = ThreadPoolExecutor(PARALLEL_WRITES)
        self._pending: dict[str, Callable[[], TableFiles]] = {}
        self._dropped: set[str] = set()
        self._own_folders: list[OwnFolder] = []

    def __getitem__(self, name: str) -> DataFrame:
        return self.warehouse.load(self._files(name))

    def __contains__(self, name: object) -> bool:
        return name in self._pending or (
            name in self.base and name not in self._dropped
        )

    def __iter__(self) -> Iterator[str]:
        return iter({*self.base} - self._dropped | {*self._pending})

    def __len__(self) -> int:
        return len([*iter(self)])

    def partitions(self, name: str) -> Counter[str]:
        """Count a table's data folders per partition. The result is empty if the table does not exist."""
        return Counter(self._files(name).folders.values() if name in self else ())

    def read_partitions(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a table without listing the files of other partitions."""
        return self.warehouse.load(self._files(name).only(partitions))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition: Column | str | None = None,
        keep: Collection[str] = (),
    ) -> None:
        """Overwrite a table with ``df``, retaining the existing partitions listed in ``keep``.

        ``partition`` is a per-row expression or a constant. Values are short strings of letters, digits, ``_``, ``-``.
        """
        retained = self._files(name).only(keep).folders if keep else {}
        if (
            retained
            and StructType.fromJson(self._files(name).schema).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"rows added to table {name} must have its columns, not {df.schema.simpleString()}"
            )
        if isinstance(partition, Column):
            df = df.withColumn(_PARTITION_COLUMN, partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
        future = self._start(
            name, df, partition if isinstance(partition, str) else NO_PARTITION
        )
        self._pending[name] = lambda: TableFiles(
            future.result().schema, {**retained, **future.result().folders}
        )

    def append(self, name: str, df: DataFrame, partition: Column | None = None) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.write(name, df, partition, keep=self.partitions(name))

    def drop(self, name: str) -> None:
        """Mark a table to be dropped on commit."""
        self._pending.pop(name, None)
        self._dropped.add(name)

    def write_split(
        self,
        df: DataFrame,
        column: str,
        tables_by_value: Mapping[str, str],
        default_table: str,
    ) -> None:
        """Overwrite several tables that share a schema in a single pass.

        ``tables_by_value`` maps each value of ``column`` to its target table; unmatched rows go to ``default_table``.
        """
        # The writer sorts rows by partition value, and integers sort much faster than strings.
        table_index = coalesce(
            array_position(lit(list(tables_by_value)), quoted_column(column)), lit(0)
        )
        future = self._start(
            "_".join(tables_by_value.values()),
            df.withColumn(_PARTITION_COLUMN, table_index),
        )
        for index, name in enumerate([default_table, *tables_by_value.values()]):
            self._pending[name] = lambda index=index: future.result().only([str(index)])

    def wait(self) -> dict[str, TableFiles]:
        """Block until all pending writes complete, re-raising the exception if one failed."""
        return {name: self._files(name) for name in self._pending}

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        staged_tables = None
        try:
            staged_tables = self.wait() if exc_value is None else None
        finally:
            self._pool.shutdown(cancel_futures=True)
            if staged_tables is None:
                for folder in self._own_folders:
                    folder.remove()
        if staged_tables is not None and (
            staged_tables or self._dropped or self.notes or self.batches
        ):
            try:
                changes = {**dict.fromkeys(self._dropped), **staged_tables}
                self.published = self.warehouse.commit(
                    self.base, changes, self.notes, self.batches
                )
            finally:
                _OWN_FOLDERS[self.warehouse.folder.path].update(self._own_folders)

    def _files(self, name: str) -> TableFiles:
        return self._pending[name]() if name in self._pending else self.base.files[name]

    def _start(self, name: str, df: DataFrame, partition: str = NO_PARTITION) -> Future:
        prefix = re.sub("[^A-Za-z0-9]+", "_", name)[:LABEL_LENGTH].strip("_") or "table"
        folder = self.warehouse.folder.reserve(f"data/{prefix}")
        self._own_folders.append(folder)
        return self._pool.submit(
            inheritable_thread_target(self.warehouse.spark)(self._store),
            df,
            folder,
            partition,
        )

    def _store(self, df: DataFrame, folder: OwnFolder, partition: str) -> TableFiles:
        schema = StructType(
            [column for column in df.schema if column.name != _PARTITION_COLUMN]
        ).jsonValue()
        if _PARTITION_COLUMN not in df.columns:
            df.write.parquet(folder.path)
            return TableFiles(schema, {folder.name: partition})
        df.write.partitionBy(_PARTITION_COLUMN).parquet(folder.path)
        partition_dirs = [
            entry
            for entry in self.warehouse.folder.names_in(folder.name)
            if entry.startswith(_PARTITION_COLUMN)
        ]
        return TableFiles(
            schema,
            {
                f"{folder.name}/{entry}": entry.partition("=")[2]
                for entry in partition_dirs
            },
        )


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"
