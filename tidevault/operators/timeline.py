"""Skew-resistant window calculations over each key's ordered rows.

`Window.partitionBy(key)` sorts all rows of a key in a single task. A `Timeline` first checks for keys that
are too large for that, and uses a plain window if there are none. Otherwise it splits each hot key into
*chunks* of consecutive rows, evaluates the window on the chunks in parallel, and adjusts each chunk's results
with carry-over values from the preceding or following chunks:

    changes = Timeline.of(df, key=["product_sku"], order=["kafka_ts", "kafka_offset"])
    prices = changes.scan(before=previous_row("price"), number=position()).rows

Split points come from a sample. They affect only load balancing: any split points give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tidevault.storage.scratch import materialize

MIN_CHUNK_ROWS_SETTING = "spark.tidevault.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 20_000
# Per-timeline limit. It bounds the size of the sample, the split point list and the broadcast carry-over.
MAX_SPLIT_POINTS = 20_000
_CHUNKS_PER_PARTITION = 4
_SAMPLES_PER_CHUNK = 32
_PLACE, _PIECE = "_place", "_piece"


@dataclass(frozen=True)
class WindowScan:
    """A window calculation that can be evaluated per chunk and then merged.

    `within` evaluates it over an ordered window of rows. `summary` aggregates a chunk, given the rows' sort
    key. `carry` computes the contribution of the other chunks over an ordered window of chunk summaries.
    `combine` merges the chunk-local value with that carry-over.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_row(*columns: str) -> WindowScan:
    """Build a scan that returns the previous row's columns as a struct, or null for a key's first row."""
    value = struct(*columns)
    return WindowScan(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda summary, window: lag(summary).over(window),
    )


def next_row(*columns: str) -> WindowScan:
    """Build a scan that returns the next row's columns as a struct, or null for a key's last row."""
    value = struct(*columns)
    return WindowScan(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda summary, window: lead(summary).over(window),
    )


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the cumulative sum through the current row, treating nulls as 0."""
    amount = coalesce(value, lit(0))
    return WindowScan(
        within=lambda window: F.sum(amount).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(amount),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def position() -> WindowScan:
    """Build a scan for the 1-based row number within each key."""
    return running_sum(lit(1))


def running_max(value: Column) -> WindowScan:
    """Build a scan for the cumulative maximum through the current row."""
    return WindowScan(
        within=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=greatest,
    )


def last_non_null(value: Column, include_own: bool = True) -> WindowScan:
    """Build a scan that forward-fills the last non-null value, including the current row if `include_own` is set."""
    frame = _cumulative_frame if include_own else _preceding_frame
    return WindowScan(
        within=lambda window: last(value, ignorenulls=True).over(frame(window)),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def total(value: Column) -> WindowScan:
    """Build a scan for the sum over all rows of each key."""
    return WindowScan(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending `order` within each `key`.

    Chained scans share one shuffle for non-skewed keys. Each scan reads the hot-key rows twice, so they are
    materialized first to keep the query plan from doubling with every scan.
    """

    _ordinary: DataFrame
    _hot: DataFrame | None
    key: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Timeline:
        """Create a timeline, splitting hot keys into chunks. Triggers a count unless `row_count` is given.

        The input is read more than once, so materialize it first if it is expensive to compute.
        Rows that tie on `order` stay in the same chunk.
        """
        # The sort key orders rows across all keys, so a single list of split points covers every key.
        keyed_df = df.withColumn(_PLACE, struct(xxhash64(*key).alias("_key"), *order))
        if not (
            split_points := _find_split_points(
                keyed_df, df.count() if row_count is None else row_count
            )
        ):
            return cls(df, None, tuple(key), tuple(order))
        is_hot = expr(
            f"{_PLACE}._key IN ({', '.join(sorted({f'{key_hash}L' for key_hash, _ in split_points}))})"
        )
        ordinary_df = keyed_df.where(~is_hot).drop(_PLACE)
        hot_df = _assign_chunks(keyed_df.where(is_hot), split_points)
        return cls(ordinary_df, hot_df, tuple(key), tuple(order))

    @property
    def is_cut(self) -> bool:
        return self._hot is not None

    @property
    def rows(self) -> DataFrame:
        return (
            self._ordinary.unionByName(self._hot.drop(_PIECE))
            if self.is_cut
            else self._ordinary
        )

    def where(self, condition: Column | str) -> Timeline:
        """Filter the rows. Subsequent scans see only those that match."""
        return replace(
            self,
            _ordinary=self._ordinary.where(condition),
            _hot=self._hot and self._hot.where(condition),
        )

    def scan(self, **scans: WindowScan) -> Timeline:
        """Add one column for each scan."""

        def apply_scans(df: DataFrame, *partition_columns: str) -> DataFrame:
            window = Window.partitionBy(*partition_columns).orderBy(*self.order)
            return df.withColumns(
                {name: scan.within(window) for name, scan in scans.items()}
            )

        ordinary_df = apply_scans(self._ordinary, *self.key)
        if not self.is_cut:
            return replace(self, _ordinary=ordinary_df)
        hot_df = materialize(self._hot)
        chunk_key = (*self.key, _PIECE)
        join_condition = expr(
            " AND ".join(f"`{name}` <=> _carried.`{name}`" for name in chunk_key)
        )
        combined_columns = {
            name: scan.combine(col(name), col(f"_carried.{name}"))
            for name, scan in scans.items()
        }
        hot_df = apply_scans(hot_df, *chunk_key).join(
            broadcast(self._carry_over(hot_df, scans)), join_condition, "left"
        )
        return replace(
            self,
            _ordinary=ordinary_df,
            _hot=hot_df.withColumns(combined_columns).drop("_carried"),
        )

    def changes_in(self, *columns: str) -> Timeline:
        """Keep each key's first row and every row that differs from the previous row in these columns.

        The comparison is null-safe. Adds a `before` struct with the previous row's values.
        """
        unchanged_sql = " AND ".join(
            f"before.`{name}` <=> `{name}`" for name in columns
        )
        return self.scan(before=previous_row(*columns)).where(
            f"before IS NULL OR NOT ({unchanged_sql})"
        )

    def _carry_over(self, hot_df: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        """Compute one carry-over row per hot-key chunk, at most 2 * `MAX_SPLIT_POINTS` rows in total."""
        sort_key = struct(*self.order)
        summary_exprs = (
            scan.summary(sort_key).alias(name) for name, scan in scans.items()
        )
        summaries_df = hot_df.groupBy(*self.key, _PIECE).agg(*summary_exprs)
        chunk_window = Window.partitionBy(*self.key).orderBy(_PIECE)
        carry_df = summaries_df.withColumns(
            {name: scan.carry(col(name), chunk_window) for name, scan in scans.items()}
        )
        return carry_df.select(struct("*").alias("_carried"))


def _find_split_points(df: DataFrame, row_count: int) -> list[tuple[int, str]]:
    """Return sorted, evenly spaced split points for keys larger than one chunk, as (key hash, JSON sort key)."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    rows_per_chunk = max(
        int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(DEFAULT_MIN_CHUNK_ROWS))),
        row_count // min(num_partitions * _CHUNKS_PER_PARTITION, MAX_SPLIT_POINTS // 2),
    )
    if row_count <= rows_per_chunk:
        return []
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, rows_per_chunk)
    split_points_df = (
        df.select(_PLACE)
        .sample(samples_per_chunk / rows_per_chunk, seed=0)
        .withColumn(
            "number",
            row_number().over(Window.partitionBy(f"{_PLACE}._key").orderBy(_PLACE)),
        )
        .where(col("number") % samples_per_chunk == 0)
        .orderBy(_PLACE)
        .select(f"{_PLACE}._key", to_json(_PLACE))
    )
    return [tuple(row) for row in split_points_df.take(MAX_SPLIT_POINTS)]


def _assign_chunks(df: DataFrame, split_points: Sequence[tuple[int, str]]) -> DataFrame:
    """Assign each hot-key row a chunk ID equal to the number of split points below its sort key.

    The binary search is unrolled into one projection per step, since Spark compiles projections but would interpret a loop.
    """
    sort_keys_type = ArrayType(df.schema[_PLACE].dataType)
    df = df.withColumn(_PIECE, lit(0))
    for bit in reversed(range(len(split_points).bit_length())):
        midpoints_json = ",".join(
            sort_key for _, sort_key in split_points[2**bit - 1 :: 2 ** (bit + 1)]
        )
        midpoint = get(from_json(lit(f"[{midpoints_json}]"), sort_keys_type), _PIECE)
        df = df.withColumn(
            _PIECE, 2 * col(_PIECE) + when(midpoint < col(_PLACE), 1).otherwise(0)
        )
    return df.drop(_PLACE)
