"""CDC audit trails for field-level changes and late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_subtract

from tidevault.cdc.changes import get_change_history
from tidevault.cdc.messages import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS, parse_changes
from tidevault.model import SourceTable, shop_model
from tidevault.operators.timeline import Timeline, previous_row, running_max
from tidevault.sources.tables import read_log
from tidevault.storage.scratch import materialize

AUDITED_USER_FIELDS = ("email", "first_name", "last_name", "phone", "status")


def late_changes(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Return changes that arrived after a change with a later event time for the same source row."""
    changes_df = materialize(
        parse_changes(messages, topics)
        .where("event_ts_ms IS NOT NULL AND length(key_bytes) > 0")
        .selectExpr(
            *ARRIVAL_ORDER, "CAST(key_bytes AS STRING) AS key_json", "event_ts_ms"
        )
        .distinct()
    )
    timeline = Timeline.of(changes_df, ["topic", "key_json"], ARRIVAL_ORDER)
    return (
        timeline.scan(newest_seen_ms=running_max(col("event_ts_ms")))
        .rows.where("event_ts_ms < newest_seen_ms")
        .select(*MESSAGE_ID_COLUMNS, "key_json", "event_ts_ms", "newest_seen_ms")
        .withColumn("behind_ms", try_subtract("newest_seen_ms", "event_ts_ms"))
    )


def detect_field_changes(
    messages: DataFrame, table: SourceTable, fields: Sequence[str]
) -> DataFrame:
    """Return one row per change and field that differs from the parent's previous row image, excluding deletes.

    The envelope's `before` image is not used because most sources leave it empty.
    """
    key_columns = table.parent.key_columns
    changes_df = get_change_history(messages, table, *fields).where("NOT is_deleted")
    stack_args = ", ".join(
        f"'{name}', CAST(before.`{name}` AS STRING), CAST(`{name}` AS STRING)"
        for name in fields
    )
    return (
        Timeline.of(changes_df, key_columns, ARRIVAL_ORDER)
        .scan(before=previous_row(*fields))
        .rows.where("before IS NOT NULL")
        .selectExpr(
            "*", f"stack({len(fields)}, {stack_args}) AS (field, old_value, new_value)"
        )
        .where("NOT old_value <=> new_value")
        .select(
            *MESSAGE_ID_COLUMNS,
            "field",
            *key_columns,
            "old_value",
            "new_value",
            col("kafka_ts").alias("changed_at"),
        )
    )


def cdc_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late-arriving changes, which overwrite newer ones because the vault applies changes in arrival order."""
    return late_changes(read_log(spark, data_dir), shop_model().topics)


def cdc_changed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user account audit trail with each changed field's old value, new value and change timestamp."""
    return detect_field_changes(
        read_log(spark, data_dir), shop_model().table("users"), AUDITED_USER_FIELDS
    )
