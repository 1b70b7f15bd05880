"""Streaming jobs that ingest the change log into the raw lake and, through staging, into the vault.

A job's `source` is either a data directory containing the archived log or a broker URL, `kafka://host:port`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidevault.cdc.lake import (
    EVENT_COLUMNS,
    LAKE_TABLE,
    append_to_lake,
    filter_lake_messages,
    get_lake_store,
)
from tidevault.cdc.messages import MESSAGE_ID_COLUMNS
from tidevault.cdc.offsets import PROGRESS_TABLE, record_progress
from tidevault.cdc.staging import staged_to_messages, stage_messages
from tidevault.model import Model, shop_model
from tidevault.sources.tables import EXTRACTED_AT
from tidevault.storage.scratch import scratch_scope
from tidevault.storage.store import TableStore, Transaction
from tidevault.streaming.runner import AVAILABLE_NOW, StreamSettings, run_stream
from tidevault.vault.bulk import read_extracts, seed_validated
from tidevault.vault.loader import (
    merge_satellites,
    queue_staged_messages,
    set_seed_cutoff,
)
from tidevault.vault.reading import get_all_versions, get_table_counts
from tidevault.vault.satellites import EXTRACT_PARTITION

log = logging.getLogger(__name__)

LOGGED_ROWS = 5
# A running stream merges a satellite once its pending changes reach both this fraction of its size and this many
# bytes. This bounds write amplification regardless of the satellite's size.
MERGE_SHARE = 0.05
MERGE_BYTES = 8 << 20


def land_in_lake(
    transaction: Transaction, batch: DataFrame, topics: Sequence[str]
) -> None:
    """Append a batch's new messages to the lake, and log the row count and a sample."""
    if (
        LAKE_TABLE in transaction.tables
        and filter_lake_messages(batch, topics).isEmpty()
    ):
        return
    appended = append_to_lake(transaction, batch, topics)
    if log.isEnabledFor(logging.INFO):
        log.info("appended %d rows to the lake", appended.count())
        for row in appended.select(
            *MESSAGE_ID_COLUMNS, "event_type", "event_timestamp"
        ).take(LOGGED_ROWS):
            log.info("sample: %s", row.asDict())


def land_in_vault(transaction: Transaction, batch: DataFrame, model: Model) -> None:
    """Stage a batch, load its new messages into the vault or quarantine them, then record the offsets."""
    queue_staged_messages(
        transaction,
        model,
        staged_to_messages(stage_messages(transaction, batch, model.topics)),
    )
    merge_satellites(transaction, model, MERGE_SHARE, MERGE_BYTES)
    record_progress(transaction, batch)


def stream_into_vault(
    store: TableStore, source: str, model: Model, settings: StreamSettings
) -> None:
    """Run `land_in_vault` on each batch, then merge all pending changes when the stream ends."""
    messages = settings.log(store.spark, source, model.topics)
    run_stream("vault", messages, store, partial(land_in_vault, model=model), settings)
    with scratch_scope(store.spark), store.transaction() as transaction:
        merge_satellites(transaction, model)


def lake_ingest_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: Model | None = None,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Stream deduplicated messages from the CDC topics into the raw lake and return the lake table."""
    topics = (model or shop_model()).topics
    store = get_lake_store(spark, target)
    run_stream(
        "lake",
        settings.log(spark, source, topics),
        store,
        partial(land_in_lake, topics=topics),
        settings,
    )
    return store.read(LAKE_TABLE).select(*EVENT_COLUMNS)


def vault_load_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: Model | None = None,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the change log through staging into every hub, link and satellite, and return their row counts."""
    model = model or shop_model()
    store = TableStore(spark, target)
    stream_into_vault(store, source, model, settings)
    return get_table_counts(store.snapshot(), model)


def vault_seed_then_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: str | None = None,
    seam: datetime = EXTRACTED_AT,
    model: Model | None = None,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Seed the vault from extracts taken at the cutoff time `seam`, stream later changes, and return all versions.

    `source` defaults to the log in `data_dir`. A change that matches its parent's seeded attributes does not
    create a new version. Each version's `origin` is `seed` or `log`.
    """
    model = model or shop_model()
    store = TableStore(spark, target)
    with scratch_scope(spark), store.transaction() as transaction:
        seed_validated(transaction, read_extracts(spark, data_dir, model, seam))
        set_seed_cutoff(transaction, model.topics, seam)
    stream_into_vault(store, source or data_dir, model, settings)
    origin_sql = f"IF(kafka_partition = {EXTRACT_PARTITION}, 'seed', 'log') AS origin"
    return (
        get_all_versions(store.snapshot(), model)
        .selectExpr("*", origin_sql)
        .drop(*MESSAGE_ID_COLUMNS)
    )


def cdc_offset_progress(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    model: Model | None = None,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a consumer progress table with the next offset to read for each topic and partition."""
    topics = (model or shop_model()).topics
    store = TableStore(spark, target)
    offsets = settings.log(spark, source, topics).select(
        *MESSAGE_ID_COLUMNS, "kafka_ts"
    )
    run_stream("progress", offsets, store, record_progress, settings)
    return store.read(PROGRESS_TABLE)
