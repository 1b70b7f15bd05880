"""Maintains a replica of a source table by merging its changes into an extract."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tidevault.cdc.changes import get_valid_changes
from tidevault.cdc.decoding import raw_field_sql
from tidevault.cdc.messages import ARRIVAL_ORDER
from tidevault.functions.field_types import parse_type
from tidevault.functions.sql_text import struct_sql
from tidevault.functions.times import instant
from tidevault.model import Field, Model, SourceTable, shop_model
from tidevault.operators.rows import with_columns_evaluated_once, last_per_key
from tidevault.sources.tables import EXTRACTED_AT, read_log, read_table
from tidevault.storage.store import TableStore


def merge_changes(
    existing_rows: DataFrame, messages: DataFrame, table: SourceTable, id_column: str
) -> DataFrame:
    """Merge the table's valid changes into `existing_rows` and add an `action` column: kept, updated or inserted.

    Only the latest change per serial ID is applied. A delete removes the row, even if its image contains only
    the ID; any other change upserts the whole row. Replaying the same changes therefore alters no data values.
    """
    resolved_keys = {name: key.hub.key.name for key in table.keys for name in key.names}
    fields = [
        Field(column.name, parse_type(column.dataType.simpleString()))
        for column in existing_rows.schema
    ]

    def decoded_field_sql(field: Field) -> str:
        return (
            f"`{resolved_keys[field.name]}`"
            if field.name in resolved_keys
            else field.type.decode(raw_field_sql(field))
        )

    row_sql = struct_sql({field.name: decoded_field_sql(field) for field in fields})
    images = with_columns_evaluated_once(
        get_valid_changes(messages, Model((table,)), kept=fields), {"new": row_sql}
    )
    changes = images.select(
        *ARRIVAL_ORDER, "is_deleted", "new", col("new")[id_column].alias("id")
    )
    latest_changes = last_per_key(
        changes.where("id IS NOT NULL"), ["id"], ARRIVAL_ORDER
    )
    return (
        existing_rows.select(col(id_column).alias("id"), struct("*").alias("old"))
        .join(latest_changes, "id", "full")
        .where("is_deleted IS NOT TRUE")
        .selectExpr(
            "coalesce(new, old) AS merged",
            "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS action",
        )
        .select("merged.*", "action")
    )


def cdc_merge_into_extract(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    extracted_at: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Merge changes since `extracted_at` into the orders extract, write the replica and return its main columns."""
    new_messages = read_log(spark, data_dir).where(
        col("kafka_ts") >= instant(extracted_at)
    )
    merged = merge_changes(
        read_table(spark, data_dir, "shop_orders"),
        new_messages,
        shop_model().table("orders"),
        "order_id",
    )
    replica = TableStore(spark, target).publish("orders_replica", merged)
    return replica.select(
        "order_id",
        "order_external_id",
        "user_external_id",
        "order_date",
        "status",
        "payment_status",
        "total_amount",
        "actual_delivery_date",
        "action",
    )
