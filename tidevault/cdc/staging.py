"""The staging table, which stores every message from the subscribed topics exactly once, regardless of content.

Staging makes downstream loads idempotent and is the source for backfilling new satellites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from tidevault.cdc.messages import (
    MESSAGE_ID_COLUMNS,
    in_topics,
    parse_messages,
    payload_json,
    exclude_stored_messages,
)
from tidevault.functions.times import epoch_millis, now
from tidevault.storage.store import Snapshot, Transaction

STAGING_TABLE = "staging"
# Key in `transaction.marks` for the latest run number. Each row's `load_run` identifies the run that inserted it.
LAST_RUN_TABLE = "staging_run"


def stage_messages(
    transaction: Transaction, messages: DataFrame, topics: Sequence[str]
) -> DataFrame:
    """Insert the topics' messages that are not yet staged, and return only the inserted rows.

    Malformed messages are retained with an `error_msg`. Existing rows are never updated.
    """
    run_number = transaction.marks[LAST_RUN_TABLE] = (
        transaction.marks.get(LAST_RUN_TABLE, 0) + 1
    )
    new_messages = exclude_stored_messages(
        messages.where(in_topics(topics)), transaction.read_if_exists(STAGING_TABLE)
    )
    arrival_ms = epoch_millis("kafka_ts")
    # Repartition first so payloads are sorted only once. The sort serves both to deduplicate and to order the files
    # by topic and offset, which improves compression and enables data skipping on topic or time filters.
    rows = parse_messages(
        new_messages.repartition(*MESSAGE_ID_COLUMNS).dropDuplicates(
            list(MESSAGE_ID_COLUMNS)
        )
    ).select(
        *MESSAGE_ID_COLUMNS,
        "kafka_ts",
        when(arrival_ms > 0, arrival_ms).alias("kafka_ts_ms"),
        "key_bytes",
        "value_bytes",
        expr(payload_json()).alias("payload_json"),
        "op",
        col("event_ts_ms").alias("source_ts_ms"),
        col("error").isNotNull().alias("has_error"),
        col("error").alias("error_msg"),
        lit(run_number).alias("load_run"),
        now().alias("loaded_at"),
    )
    return transaction.append(STAGING_TABLE, rows)


def read_staged_messages(snapshot: Snapshot) -> DataFrame:
    """Read all staged rows as messages; see `staged_to_messages`."""
    return staged_to_messages(snapshot.read(STAGING_TABLE))


def staged_to_messages(staged: DataFrame) -> DataFrame:
    """Select the original message columns and `load_run` from staged rows."""
    return staged.select(
        *MESSAGE_ID_COLUMNS, "kafka_ts", "key_bytes", "value_bytes", "load_run"
    )
