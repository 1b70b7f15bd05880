"""Kafka offset tracking: per-partition progress and gap detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidevault.cdc.messages import MESSAGE_ID_COLUMNS
from tidevault.operators.rows import union_all
from tidevault.operators.timeline import Timeline, previous_row
from tidevault.sources.tables import LOG_TABLE, read_table
from tidevault.storage.scratch import materialize
from tidevault.storage.store import Transaction

PROGRESS_TABLE = "offset_progress"
PARTITION = ("topic", "kafka_partition")


def record_progress(transaction: Transaction, messages: DataFrame) -> DataFrame:
    """Merge a batch's offsets into the progress table, which has one row per Kafka partition.

    The table is committed with the transaction's other writes, so it is never ahead of the data.
    """
    batch_progress = messages.selectExpr(
        *PARTITION,
        "kafka_offset AS first_offset",
        "kafka_offset + 1 AS next_offset",
        "kafka_ts AS last_arrival",
        "1L AS delivered_rows",
    )
    progress = (
        union_all([batch_progress, transaction.read_if_exists(PROGRESS_TABLE)])
        .groupBy(*PARTITION)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("next_offset").alias("next_offset"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("delivered_rows").alias("delivered_rows"),
        )
    )
    return transaction.replace(PROGRESS_TABLE, progress)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per gap between received offsets, with the arrival times before and after it."""
    offsets = materialize(messages.select(*MESSAGE_ID_COLUMNS, "kafka_ts").distinct())
    with_previous = Timeline.of(offsets, PARTITION, ["kafka_offset"]).scan(
        before=previous_row("kafka_offset", "kafka_ts")
    )
    return with_previous.rows.where(
        "kafka_offset - 1 > before.kafka_offset"
    ).selectExpr(
        *PARTITION,
        "before.kafka_offset + 1 AS gap_start",
        "kafka_offset - 1 AS gap_end",
        "kafka_offset - 1 - before.kafka_offset AS missing",
        "before.kafka_ts AS ts_before",
        "kafka_ts AS ts_after",
    )


def cdc_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges to identify which changes were lost and when."""
    return find_offset_gaps(read_table(spark, data_dir, LOG_TABLE))
