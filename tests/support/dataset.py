"""Expose a data directory as Python objects and DuckDB views."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.log_reading import LINKS, Message


def group_by_key(items: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    """Group items by key, preserving input order."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


class Dataset:
    def __init__(self, folder: Path | str):
        self.folder = str(folder)

    def arrow(self, table: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{table}.parquet")

    def rows(self, table: str, *non_null_columns: str) -> list[dict]:
        """Return a table's rows, dropping those with a null in any of `non_null_columns`."""
        return [
            row
            for row in self.arrow(table).to_pylist()
            if all(row[name] is not None for name in non_null_columns)
        ]

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(path.stem)
            return connection.sql(query).to_arrow_table()

    @cached_property
    def all_messages(self) -> list[Message]:
        """Messages from all topics in arrival order, deduplicated by topic, partition and offset."""
        rows = {
            (row["topic"], row["kafka_partition"], row["kafka_offset"]): row
            for row in self.rows("cdc_messages")
        }
        return sorted(
            (Message(**row) for row in rows.values()),
            key=lambda message: (message.kafka_ts, message.id),
        )

    @cached_property
    def messages(self) -> list[Message]:
        """Deduplicated messages from the shop's twelve source topics."""
        return [message for message in self.all_messages if message.table]

    def valid(self, *tables: str) -> list[Message]:
        """Return valid changes for the given source tables (all tables by default)."""
        return [
            m
            for m in self.messages
            if m.is_valid and (not tables or m.table.name in tables)
        ]

    def histories(self, table: str) -> dict[tuple, list[Message]]:
        """Group a source table's valid changes by parent key."""
        return group_by_key(
            (change for change in self.valid(table) if change.parent),
            lambda change: change.parent,
        )

    def latest(self, table: str) -> dict[Hashable, Message]:
        """Return the latest valid change per parent key (a composite key for order lines)."""
        return {
            parent if parent[1:] else parent[0]: changes[-1]
            for parent, changes in self.histories(table).items()
        }

    def pairs(self, left: str, right: str) -> dict[tuple, list[Message]]:
        """Return the valid changes that link two entities, grouped by key pair."""
        changes_by_pair = group_by_key(
            self.valid(LINKS[left, right]),
            lambda change: (change.keys[left], change.keys[right]),
        )
        return {
            pair: changes
            for pair, changes in changes_by_pair.items()
            if None not in pair
        }

    def partners(self, left: str, right: str) -> dict[str, list[str]]:
        """Map each left key to the distinct right keys linked to it."""
        pairs_by_left_key = group_by_key(self.pairs(left, right), lambda pair: pair[0])
        return {
            left_key: [right_key for _, right_key in pairs]
            for left_key, pairs in pairs_by_left_key.items()
        }
