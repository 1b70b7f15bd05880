"""Parquet table storage with atomic multi-table commits.

Spark writes each batch to a new, immutable folder. A numbered commit file then lists the folders of each table.
A table is the union of its folders; there is no merge-on-read or row filtering. As a result, readers never see
partial writes, a failed job leaves the previous state intact, and a table can be overwritten from its own data.

    <root>/<table>/load_id=0000000007-1f3a9c2e/[<partition>/]part-*.parquet
    <root>/_commits/0000000007.json

A store supports a single writer: if two transactions overlap, the second to commit fails.
"""

from __future__ import annotations

import json
import time
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from tidevault.storage.files import FileSystem
from tidevault.storage.scratch import NO_SUCCESS_MARKER, scratch_path

_LOAD_ID_COLUMN = "load_id"
# zstd compresses message payloads much better than Spark's default codec, and level 1 adds little overhead.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the store after this transaction began."""


@dataclass(frozen=True)
class TableEntry:
    """A table's metadata in a commit. `folders` maps paths relative to the table root to their size in bytes."""

    schema: dict
    partition_by: list[str]
    folders: dict[str, int]

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)


def parse_partition_values(folder: str) -> tuple[str, ...]:
    """Extract the partition values from a table folder's path, without unescaping them."""
    return tuple(segment.partition("=")[2] for segment in folder.split("/")[1:])


def row_folder() -> Column:
    """Return a column with the folder that each row of a stored table was read from."""
    return regexp_extract("_metadata.file_path", f".*/({_LOAD_ID_COLUMN}=.*)/", 1)


class TableStore:
    """A collection of tables under `root`, which defaults to scratch space that is deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "store")
        self.files = FileSystem(spark, self.root)
        # Folders written by this instance, mapped to the time each was first found to be unreferenced.
        self.own_folders: dict[tuple[str, str], float | None] = {}
        self._known_commit = 0

    def area(self, name: str) -> TableStore:
        """Return a nested store with its own commit log, so the two stores can be written concurrently."""
        return TableStore(self.spark, f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a table at the latest commit. The result is unaffected by later commits."""
        return self.snapshot().read(name)

    def snapshot(self) -> Snapshot:
        """Return a consistent snapshot of all tables at the latest commit."""
        return Snapshot(self, self._newest_commit())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the `with` block exits. Nothing is committed if the block raises."""
        transaction = Transaction(self, self._newest_commit())
        yield transaction
        transaction.commit()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in its own transaction and return the stored table."""
        with self.transaction() as transaction:
            return transaction.replace(name, df)

    def discard_own_replaced(self, grace_seconds: float) -> None:
        """Delete folders written by this instance that have been unreferenced for at least `grace_seconds`."""
        snapshot, now = self.snapshot(), time.monotonic()
        for (name, folder), unreferenced_since in list(self.own_folders.items()):
            if folder not in snapshot.folders(name):
                self.own_folders[name, folder] = unreferenced_since = (
                    unreferenced_since or now
                )
                if now - unreferenced_since >= grace_seconds:
                    self.files.remove_own(f"{self.root}/{name}/{folder}")
                    del self.own_folders[name, folder]

    def commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:010d}.json"

    def _newest_commit(self) -> int:
        """Find the latest commit by exponential search. Commit numbers are contiguous, so no listing is needed."""
        step = 1
        while step:
            if self.files.exists(self.commit_path(self._known_commit + step)):
                self._known_commit += step
                step *= 2
            else:
                step //= 2
        return self._known_commit


class Snapshot:
    """The tables as of one commit, plus its `marks`: small JSON values that jobs use to track progress."""

    def __init__(self, store: TableStore, number: int):
        self.store = store
        self.spark = store.spark
        self.number = number
        commit = (
            json.loads(store.files.read_text(store.commit_path(number)))
            if number
            else {}
        )
        self.tables = {
            name: TableEntry(**entry)
            for name, entry in commit.get("tables", {}).items()
        }
        self.marks = commit.get("marks", {})

    def folders(self, name: str) -> dict[str, int]:
        """Return a table's folders and their sizes in bytes, oldest first. Empty if the table doesn't exist."""
        return self.tables[name].folders if name in self.tables else {}

    def read(self, name: str, folders: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to `folders`. Raise `KeyError` if the table doesn't exist."""
        if name not in self.tables:
            raise KeyError(
                f"{self.store.root} has no table {name}; run the job that loads it first"
            )
        entry = self.tables[name]
        base_path = f"{self.store.root}/{name}"
        reader = self.spark.read.schema(entry.struct).option("basePath", base_path)
        df = reader.parquet(
            *(
                f"{base_path}/{folder}"
                for folder in (entry.folders if folders is None else folders)
            )
        )
        return df.selectExpr(*(f"`{column}`" for column in entry.struct.names))

    def read_if_exists(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it doesn't exist."""
        return self.read(name) if name in self.tables else None


class Transaction(Snapshot):
    """A set of writes that commit atomically. Reads within the transaction see its uncommitted writes.

    Different tables may be written from different threads. `base` is the snapshot at the start of the transaction.
    """

    def __init__(self, store: TableStore, number: int):
        super().__init__(store, number)
        self.base = Snapshot(store, number)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        replacing: Collection[str] = (),
    ) -> DataFrame:
        """Append rows, remove the folders in `replacing` from the table, and return only the newly stored rows."""
        entry = self.tables.get(name) or TableEntry(
            df.schema.jsonValue(), list(partition_by), {}
        )
        if schema_diff := {c.simpleString() for c in df.schema} ^ {
            c.simpleString() for c in entry.struct
        }:
            raise ValueError(
                f"the rows and the table {name} differ in {sorted(schema_diff)}"
            )
        replaced_folders = set(replacing)
        retained_folders = {
            folder: size
            for folder, size in entry.folders.items()
            if folder not in replaced_folders
        }
        return self._write(
            name, df, TableEntry(entry.schema, entry.partition_by, retained_folders)
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        return self._write(
            name, df, TableEntry(df.schema.jsonValue(), list(partition_by), {})
        )

    def widen(self, name: str, schema: StructType) -> None:
        """Widen a table's column types without a rewrite. Existing Parquet files must be readable with `schema`."""
        self.tables[name] = TableEntry(
            schema.jsonValue(),
            self.tables[name].partition_by,
            self.tables[name].folders,
        )

    def clear(self, name: str) -> None:
        """Truncate a table."""
        self.tables[name] = TableEntry(
            self.tables[name].schema, self.tables[name].partition_by, {}
        )

    def changed_tables(self) -> list[str]:
        """Return the names of the tables modified so far in this transaction."""
        return [
            name
            for name, entry in self.tables.items()
            if entry != self.base.tables.get(name)
        ]

    def commit(self) -> None:
        """Write the store's next commit if any table or mark has changed."""
        if (self.tables, self.marks) != (self.base.tables, self.base.marks):
            commit_json = json.dumps(
                {"tables": self.tables, "marks": self.marks}, default=asdict
            )
            try:
                self.store.files.publish_text(
                    self.store.commit_path(self.number + 1), commit_json
                )
            except FileExistsError:
                raise ConcurrentWriteError(
                    f"another job wrote to {self.store.root} during the transaction"
                ) from None

    def _write(self, name: str, df: DataFrame, entry: TableEntry) -> DataFrame:
        load_folder = f"{_LOAD_ID_COLUMN}={self.number + 1:010d}-{uuid4().hex[:8]}"
        path = f"{self.store.root}/{name}/{load_folder}"
        df.write.options(**NO_SUCCESS_MARKER, **_COMPRESSION).partitionBy(
            *entry.partition_by
        ).parquet(path)
        new_folders = {
            load_folder + folder: size
            for folder, size in self.store.files.folders_with_rows(path).items()
        }
        if not new_folders:
            self.store.files.remove_own(path)
        self.store.own_folders.update({(name, folder): None for folder in new_folders})
        self.tables[name] = TableEntry(
            entry.schema, entry.partition_by, entry.folders | new_folders
        )
        return self.read(name, new_folders)
