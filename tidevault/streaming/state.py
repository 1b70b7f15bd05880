"""Streaming state stored in append-only tables.

The streaming reports never drop late rows, so their state never expires. State stored in tables is pre-aggregated
before each shuffle, can be queried, and is committed atomically with the report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidevault.operators.rows import semi_join
from tidevault.storage.store import Snapshot, Transaction

_MARK_PREFIX = "tally."
_MIN_COMPACTION_BYTES = 1 << 20


@dataclass(frozen=True)
class IncrementalAggregate:
    """A merge-on-read aggregate: each batch appends one partial aggregate per affected key, and reads combine them.

    Columns are summed, except those listed in `greatest` (max) or `least` (min). Keys whose aggregated values match
    the SQL predicate `gone_if` are filtered out.
    """

    name: str
    key: Sequence[str]
    greatest: Sequence[str] = ()
    least: Sequence[str] = ()
    gone_if: str = "false"

    @classmethod
    def all_in(cls, snapshot: Snapshot) -> list[IncrementalAggregate]:
        """Return all incremental aggregates registered in the snapshot."""
        return [
            cls(**mark["tally"])
            for name, mark in snapshot.marks.items()
            if name.startswith(_MARK_PREFIX)
        ]

    @property
    def table(self) -> str:
        return f"{self.name}_entries"

    def add(self, transaction: Transaction, df: DataFrame) -> DataFrame:
        """Append and return the partial aggregates of `df`. Compact the table whenever it has doubled in size."""

        def get_table_bytes() -> int:
            return sum(transaction.folders(self.table).values())

        appended = transaction.append(self.table, self._fold(df))
        mark = transaction.marks.get(_MARK_PREFIX + self.name)
        if mark and get_table_bytes() > 2 * max(
            mark["folded_bytes"], _MIN_COMPACTION_BYTES
        ):
            transaction.replace(self.table, self.read(transaction))
            mark = None
        transaction.marks[_MARK_PREFIX + self.name] = mark or {
            "tally": asdict(self),
            "folded_bytes": get_table_bytes(),
        }
        return appended

    def read(
        self, snapshot: Snapshot, key_filter: DataFrame | None = None
    ) -> DataFrame:
        """Return one aggregated row per key.

        If given, `key_filter` holds a subset of the key columns and is applied as a semi join before aggregating.
        """
        partials = snapshot.read(self.table)
        filtered = (
            partials
            if key_filter is None
            else semi_join(partials, key_filter, key_filter.columns)
        )
        return self._fold(filtered).where(f"NOT ({self.gone_if})")

    def _fold(self, df: DataFrame) -> DataFrame:
        agg_funcs = {column: F.sum for column in df.columns if column not in self.key}
        agg_funcs |= dict.fromkeys(self.greatest, F.max) | dict.fromkeys(
            self.least, F.min
        )
        return df.groupBy(*self.key).agg(
            *(agg_func(column).alias(column) for column, agg_func in agg_funcs.items())
        )


def update_report_incrementally(
    transaction: Transaction,
    report: IncrementalAggregate,
    get_contributions: Callable[[Snapshot, DataFrame | None], DataFrame],
    affected_keys: DataFrame,
) -> None:
    """Retract the pre-transaction contributions of `affected_keys` from a report and add their current ones.

    `get_contributions(snapshot, keys)` returns the rows to sum for the given state keys, or for all keys if None.
    """
    if report.table not in transaction.tables:
        report.add(transaction, get_contributions(transaction, None))
        return
    previous = get_contributions(transaction.base, affected_keys)
    retractions = previous.withColumns(
        {name: -col(name) for name in previous.columns if name not in report.key}
    )
    report.add(
        transaction,
        get_contributions(transaction, affected_keys).unionByName(retractions),
    )
