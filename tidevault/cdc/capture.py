"""Snapshot-based CDC for sources whose write-ahead log is not accessible."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    to_json,
    unix_date,
)
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from tidevault.cdc.messages import MESSAGE_ID_COLUMNS
from tidevault.functions.times import epoch_micros, epoch_millis, instant
from tidevault.model import shop_model
from tidevault.operators.timeline import Timeline, position
from tidevault.sources.tables import EXTRACTED_AT, read_table
from tidevault.storage.store import TableStore

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def encode_row_image(schema: StructType) -> Column:
    """Encode a row in the CDC log format, with timestamps as epoch microseconds and dates as epoch days."""
    encoders = {TimestampNTZType(): epoch_micros, DateType(): unix_date}
    return struct(
        *(
            encoders.get(field.dataType, col)(field.name).alias(field.name)
            for field in schema
        )
    )


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, id_column: str, business_key: str
) -> DataFrame:
    """Return the inserts, updates and deletes between two table snapshots, with their CDC envelopes."""

    def select_row_images(df: DataFrame, name: str) -> DataFrame:
        return df.select(id_column, encode_row_image(after_df.schema).alias(name))

    diff_sql = ", ".join(
        f"IF(before.`{name}` <=> after.`{name}`, NULL, '{name}')"
        for name in after_df.columns
    )
    return (
        select_row_images(before_df, "before")
        .join(select_row_images(after_df, "after"), id_column, "full")
        .where("NOT before <=> after")
        .withColumn(
            "op",
            expr(
                "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END"
            ),
        )
        .select(
            id_column,
            "op",
            coalesce("after", "before")[business_key].alias(business_key),
            expr(
                f"IF(op = 'u', array_compact(array({diff_sql})), NULL) AS changed_columns"
            ),
            to_json(struct("op", "before", "after"), _KEEP_NULLS_OPTIONS).alias(
                "envelope"
            ),
        )
    )


def build_snapshot_messages(
    df: DataFrame,
    topic: str,
    id_column: str,
    extracted_at: datetime,
    num_partitions: int = 1,
) -> DataFrame:
    """Convert a full table to its topic's initial snapshot messages (op `r`), using the CDC log schema.

    Within each Kafka partition, offsets are contiguous, start at 0 and are ordered by ID.
    """
    partitioned_df = df.withColumn(
        "kafka_partition", pmod(F.hash(id_column), lit(num_partitions))
    )
    numbered_df = (
        Timeline.of(partitioned_df, ["kafka_partition"], [id_column])
        .scan(_number=position())
        .rows
    )
    snapshot_ts_ms = epoch_millis(instant(extracted_at)).alias("ts_ms")
    envelope = struct(
        lit(None).cast("string").alias("before"),
        encode_row_image(df.schema).alias("after"),
        struct(snapshot_ts_ms).alias("source"),
        lit("r").alias("op"),
        snapshot_ts_ms,
    )
    return numbered_df.select(
        lit(topic).alias("topic"),
        "kafka_partition",
        (col("_number") - 1).alias("kafka_offset"),
        instant(extracted_at).alias("kafka_ts"),
        to_json(struct(id_column)).cast("binary").alias("key_bytes"),
        to_json(envelope, _KEEP_NULLS_OPTIONS).cast("binary").alias("value_bytes"),
        id_column,
    )


def snapshot_diff_changelog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the changelog between the previous and current snapshots of the users table."""
    before_df, after_df = (
        read_table(spark, data_dir, name) for name in ("shop_users_prev", "shop_users")
    )
    changelog_df = diff_snapshots(before_df, after_df, "user_id", "user_external_id")
    return TableStore(spark, target).publish("users_changelog", changelog_df)


def snapshot_to_messages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    extracted_at: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Write the orders extract as the initial snapshot of its CDC topic."""
    orders_df = read_table(spark, data_dir, "shop_orders")
    topic = shop_model().table("orders").topic
    messages = build_snapshot_messages(orders_df, topic, "order_id", extracted_at)
    stored_df = TableStore(spark, target).publish("orders_snapshot_messages", messages)
    return stored_df.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "order_id",
        "CAST(key_bytes AS STRING) AS key_json",
        "CAST(value_bytes AS STRING) AS value_json",
    )
