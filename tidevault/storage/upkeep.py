"""Table maintenance: list folders by date, compact partitions and find unreferenced folders."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

from tidevault.functions.times import DateRange
from tidevault.storage.store import Snapshot, Transaction, parse_partition_values

SMALL_FOLDER_BYTES = 64 << 20


def list_folders_for_days(
    snapshot: Snapshot, name: str, date_range: DateRange | None
) -> list[str]:
    """List a table's folders within `date_range`, or all if it is None. The first partition column must be a date."""
    start_date, end_date = date_range or (date.min, date.max)
    return [
        folder
        for folder in snapshot.folders(name)
        if start_date
        <= date.fromisoformat(parse_partition_values(folder)[0])
        <= end_date
    ]


def merge_folders(
    transaction: Transaction,
    name: str,
    at_least: int,
    below_bytes: float = SMALL_FOLDER_BYTES,
) -> None:
    """Compact each partition's small folders into one if it has `at_least` or more of them."""
    small_folders_by_partition = defaultdict(list)
    for folder, size in transaction.folders(name).items():
        if size < below_bytes:
            small_folders_by_partition[parse_partition_values(folder)].append(folder)
    if folders_to_compact := [
        folder
        for folders in small_folders_by_partition.values()
        if len(folders) >= at_least
        for folder in folders
    ]:
        df = transaction.read(name, folders_to_compact).hint(
            "rebalance", *transaction.tables[name].partition_by
        )
        transaction.append(name, df, replacing=folders_to_compact)


def compact_partitions(transaction: Transaction, name: str) -> None:
    """Compact each partition that spans multiple folders into one, regardless of size."""
    merge_folders(transaction, name, at_least=2, below_bytes=math.inf)


def find_unreferenced_folders(snapshot: Snapshot) -> list[str]:
    """List replaced or uncommitted folders of the snapshot's tables, for a retention job to delete.

    A running job may still read or commit one. Only delete folders that stay unreferenced for longer than a job runs.
    """
    root = snapshot.store.root
    return [
        f"{root}/{name}{folder}"
        for name in snapshot.tables
        for folder in snapshot.store.files.folders_with_rows(f"{root}/{name}")
        if folder.removeprefix("/") not in snapshot.folders(name)
    ]
