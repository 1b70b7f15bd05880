"""Writes a stream to a table store with exactly-once batch semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidevault.operators.parallel import for_each
from tidevault.sources.streams import (
    MAX_FILES_PER_BATCH,
    MAX_OFFSETS_PER_BATCH,
    stream_log,
)
from tidevault.storage.scratch import scratch_scope
from tidevault.storage.store import TableStore, Transaction
from tidevault.storage.upkeep import merge_folders

# Spark local property holding the running query's id. The id is stable for the lifetime of the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    Attributes:
        checkpoint: Checkpoint location. Defaults to a directory in the job's store.
        interval: Trigger interval, such as "10 seconds". If set, the job runs until stopped; otherwise it
            processes the available data and returns.
        max_files: Maximum files per batch from a file source.
        max_offsets: Maximum offsets per batch from a broker.
        merge_after: Number of small batches appended to a table before their files are compacted.
        grace_seconds: Retention period for files that the stream wrote and later replaced. Must exceed the
            duration of the longest read.
        skip_expired: Skip offsets that have expired on the broker instead of failing.
    """

    checkpoint: str | None = None
    interval: str | None = None
    max_files: int = MAX_FILES_PER_BATCH
    max_offsets: int = MAX_OFFSETS_PER_BATCH
    merge_after: int = 16
    grace_seconds: float = 86_400.0
    skip_expired: bool = False

    def log(self, spark: SparkSession, source: str, topics: Sequence[str]) -> DataFrame:
        """Read the change log as a stream with the configured batch limits."""
        return stream_log(
            spark, source, topics, self.max_files, self.max_offsets, self.skip_expired
        )


AVAILABLE_NOW = StreamSettings()


def run_stream(
    name: str,
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[Transaction, DataFrame], object],
    settings: StreamSettings = AVAILABLE_NOW,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` for each batch in a transaction that also records the batch id.

    Spark replays the last batch after a restart. If that batch was committed it is skipped; otherwise none of its
    writes ever became visible. The stream fails if its checkpoint differs from the one that loaded the store, or
    is behind the store, because batches would be applied twice.
    """
    mark_key = f"stream.{name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        position = [
            store.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
            batch_id,
        ]
        with scratch_scope(store.spark), store.transaction() as transaction:
            last_committed = transaction.marks.get(mark_key)
            if last_committed and (
                last_committed[0] != position[0] or last_committed[1] > batch_id
            ):
                raise ValueError(
                    f"{store.root} was loaded with another checkpoint; restore it or use a new target"
                )
            if last_committed == position:
                # Force evaluation: stateful operators only save their state when the batch is computed.
                batch.write.format("noop").mode("append").save()
            else:
                process_batch(transaction, batch)
                transaction.marks[mark_key] = position
                compact_table = partial(
                    merge_folders, transaction, at_least=settings.merge_after
                )
                for_each(store.spark, transaction.changed_tables(), compact_table)
        store.discard_own_replaced(settings.grace_seconds)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option(
            "checkpointLocation",
            settings.checkpoint or f"{store.root}/_checkpoints/{name}",
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    with store.transaction() as transaction:
        if mark_key not in transaction.marks:
            # An empty source triggers no batches, so process an empty one to create the tables for readers.
            process_batch(
                transaction, store.spark.createDataFrame([], stream_df.schema).limit(0)
            )
            transaction.marks[mark_key] = []
