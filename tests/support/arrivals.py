"""Simulate incremental file arrival and inject commit failures for streaming tests."""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.dataset import Dataset
from tidevault.storage.store import Transaction


def simulate_incremental_loads(
    data: Dataset, table: str, output_dir: Path, num_parts: int
) -> Iterator[Dataset]:
    """Copy a dataset, adding one part file of `table` per step and yielding the cumulative dataset."""
    shutil.copytree(
        data.folder, output_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    output_dir.chmod(0o755)
    (output_dir / f"{table}.parquet").mkdir()
    rows = data.arrow(table)
    part_size = len(rows) // num_parts + 1
    for part in range(num_parts):
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(rows.slice(part * part_size, part_size), output_dir / "incoming")
        (output_dir / "incoming").rename(
            output_dir / f"{table}.parquet" / f"part-{part}.parquet"
        )
        yield Dataset(output_dir)


@contextmanager
def crash_at_commit(target: Path | str, after: bool) -> Iterator[None]:
    """Inject a crash at the first commit to a store under `target` and assert that the block raises.

    The crash occurs just after the commit is published if `after` is true, otherwise just before.
    """
    original_commit = Transaction.commit

    def failing_commit(transaction: Transaction) -> None:
        should_crash = Path(transaction.store.root).is_relative_to(target)
        if after or not should_crash:
            original_commit(transaction)
        if should_crash:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Transaction, "commit", failing_commit)
        yield
