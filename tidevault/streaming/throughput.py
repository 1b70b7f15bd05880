"""Change stream monitoring: hourly message counts and delivery lag per topic, by source event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tidevault.cdc.messages import (
    ARRIVAL_ORDER,
    UNTYPED_IMAGE_SCHEMA,
    event_time,
    parse_messages,
    deduplicate_new_messages,
)
from tidevault.functions.times import HOUR, epoch_millis, floor_timestamp
from tidevault.model import Model, shop_model
from tidevault.storage.store import TableStore, Transaction
from tidevault.streaming.runner import AVAILABLE_NOW, StreamSettings, run_stream
from tidevault.streaming.state import IncrementalAggregate

THROUGHPUT = IncrementalAggregate(
    "topic_throughput", ["topic", "window_start"], greatest=["max_lag_ms"]
)
LATE_AFTER_MS = 60_000
_COUNTED_MESSAGES_TABLE = "topic_throughput_messages"


def count_messages(transaction: Transaction, batch: DataFrame) -> None:
    """Deduplicate messages and add the new ones to their hourly event-time windows, however late they arrive."""
    parsed = parse_messages(batch, UNTYPED_IMAGE_SCHEMA).select(
        *ARRIVAL_ORDER,
        event_time().alias("time"),
        expr("(size(image) > 0) IS TRUE AS is_change"),
        col("error").isNotNull().alias("is_broken"),
    )
    new_messages = transaction.append(
        _COUNTED_MESSAGES_TABLE,
        deduplicate_new_messages(
            parsed, transaction.read_if_exists(_COUNTED_MESSAGES_TABLE), arrivals=batch
        ),
    )
    lag_ms = epoch_millis("kafka_ts") - epoch_millis("time")
    counts = new_messages.select(
        "topic",
        floor_timestamp("time", HOUR).alias("window_start"),
        lit(1).alias("messages"),
        col("is_change").cast("int").alias("changes"),
        col("is_broken").cast("int").alias("broken"),
        (lag_ms > LATE_AFTER_MS).cast("int").alias("late_messages"),
        lag_ms.alias("max_lag_ms"),
    )
    THROUGHPUT.add(transaction, counts)


def stream_topic_throughput(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: Model | None = None,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly message counts and delivery lag per topic. Redelivered messages are counted once."""
    topics = (model or shop_model()).topics
    store = TableStore(spark, target)
    run_stream(
        THROUGHPUT.name,
        settings.log(spark, source, topics),
        store,
        count_messages,
        settings,
    )
    return THROUGHPUT.read(store.snapshot())
