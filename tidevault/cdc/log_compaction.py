"""Compacts the log to the latest message per key, so new consumers can bootstrap without replaying the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, length

from tidevault.cdc.messages import ARRIVAL_ORDER, in_topics
from tidevault.model import Model, shop_model
from tidevault.operators.rows import last_per_key
from tidevault.sources.tables import LOG_TABLE, read_table
from tidevault.storage.store import TableStore


def compact_log(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return the latest message per key with its `superseded` count. Keys that end in a tombstone are dropped.

    As in broker-side log compaction, keys are compared as bytes and nothing is parsed.
    """
    key_columns = ["topic", "key_bytes"]
    keyed_messages = messages.where(in_topics(topics) & (length("key_bytes") > 0))
    counts = keyed_messages.groupBy(*key_columns).agg(
        (count_distinct("kafka_partition", "kafka_offset") - 1).alias("superseded")
    )
    latest = last_per_key(keyed_messages, key_columns, ARRIVAL_ORDER).where(
        "value_bytes IS NOT NULL"
    )
    return latest.join(counts, key_columns).select(*messages.columns, "superseded")


def cdc_log_compaction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Compact the change log to the latest message per key and write the result."""
    compacted = compact_log(
        read_table(spark, data_dir, LOG_TABLE), (model or shop_model()).topics
    )
    return TableStore(spark, target).publish("compacted_log", compacted)
