"""Reconciliation between pipeline stages: the log against staging and the lake, and the log against an extract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
    zeroifnull,
)

from tidevault.cdc.changes import get_table_changes
from tidevault.cdc.lake import LAKE_TABLE, append_to_lake, get_lake_store
from tidevault.cdc.messages import ARRIVAL_ORDER, in_topics
from tidevault.cdc.staging import STAGING_TABLE, stage_messages
from tidevault.functions.times import instant
from tidevault.model import Model, shop_model
from tidevault.operators.parallel import run_all
from tidevault.operators.rows import all_not_null, last_per_key, literal_rows, union_all
from tidevault.sources.tables import EXTRACTED_AT, LOG_START, read_log, read_table
from tidevault.storage.store import TableStore

_MEASURES = (
    "delivered_rows",
    "staged_rows",
    "lake_rows",
    "end_offsets",
    "missing_offsets",
    "new_offsets",
    "new_staged_rows",
    "new_lake_rows",
)
# Maps each message table to its row count measure and arrival timestamp column.
_STORES = {
    STAGING_TABLE: ("staged_rows", "kafka_ts"),
    LAKE_TABLE: ("lake_rows", "kafka_timestamp"),
}


def reconcile_stage_counts(
    messages: DataFrame,
    tables: Mapping[str, DataFrame | None],
    topics: Sequence[str],
    baseline: datetime,
) -> DataFrame:
    """Report each topic's offsets, its row counts in the log, staging and the lake, and growth since `baseline`.

    A table that doesn't exist yet is treated as empty. A lack of growth is reported as zero, not as an error.
    """
    baseline_ts = instant(baseline)
    end_offset = F.max("kafka_offset") + 1
    baseline_end_offset = zeroifnull(
        F.max(when(col("kafka_ts") < baseline_ts, col("kafka_offset") + 1))
    )
    partition_stats_df = (
        messages.groupBy("topic", "kafka_partition")
        .agg(
            count("*").alias("delivered_rows"),
            end_offset.alias("end_offsets"),
            (end_offset - F.min("kafka_offset") - count_distinct("kafka_offset")).alias(
                "missing_offsets"
            ),
            (end_offset - baseline_end_offset).alias("new_offsets"),
        )
        .drop("kafka_partition")
    )
    table_count_dfs = [
        tables[name]
        .groupBy("topic")
        .agg(
            count("*").alias(measure),
            count_if(col(arrival_column) >= baseline_ts).alias(f"new_{measure}"),
        )
        for name, (measure, arrival_column) in _STORES.items()
        if tables.get(name) is not None
    ]
    zero_counts_df = literal_rows(
        messages.sparkSession,
        [{"topic": topic, **dict.fromkeys(_MEASURES, 0)} for topic in topics],
    )
    counts_df = union_all([zero_counts_df, partition_stats_df, *table_count_dfs]).where(
        in_topics(topics)
    )
    return counts_df.groupBy("topic").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )


def reconcile_shipments(
    shipments_df: DataFrame,
    messages: DataFrame,
    log_start: datetime,
    extracted_at: datetime,
) -> DataFrame:
    """Return shipments that differ between the extract and the log's state as of `extracted_at`.

    A shipment last updated before `log_start` is not expected in the log.
    """
    key = "shipment_external_id"
    changes_df = get_table_changes(
        messages.where(col("kafka_ts") < instant(extracted_at)),
        shop_model().table("shipments"),
    )
    log_states_df = changes_df.selectExpr(
        key,
        *ARRIVAL_ORDER,
        "is_deleted",
        "(status, package_count, warehouse_code) AS logged",
    )
    extract_df = shipments_df.where(all_not_null(key)).select(
        key,
        expr(
            "(status, package_count, origin_warehouse_code AS warehouse_code) AS extracted"
        ),
        (col("updated_at") >= instant(log_start)).alias("is_expected"),
    )
    finding_sql = """CASE WHEN logged IS NULL THEN IF(is_expected, 'missing_in_log', NULL)
                      WHEN extracted IS NULL THEN IF(is_deleted, NULL, 'missing_in_extract')
                      WHEN is_deleted THEN 'deleted_in_log'
                      WHEN NOT extracted <=> logged THEN 'different' END"""
    return (
        extract_df.join(last_per_key(log_states_df, [key], ARRIVAL_ORDER), key, "full")
        .selectExpr(
            key,
            f"{finding_sql} AS finding",
            "extracted.status AS extract_status",
            "logged.status AS log_status",
        )
        .where(all_not_null("finding"))
    )


def reconcile_store(
    spark: SparkSession,
    data_dir: str,
    target: str,
    baseline: datetime = EXTRACTED_AT,
    model: Model | None = None,
) -> DataFrame:
    """Reconcile log offsets with the staging and lake row counts at `target` per topic, and report their growth."""
    stores = {
        STAGING_TABLE: TableStore(spark, target),
        LAKE_TABLE: get_lake_store(spark, target),
    }
    tables = {
        name: store.snapshot().read_if_exists(name) for name, store in stores.items()
    }
    return reconcile_stage_counts(
        read_log(spark, data_dir), tables, (model or shop_model()).topics, baseline
    )


def ingest_reconciliation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    baseline: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Ingest the shop's log into staging and the lake, then reconcile both tables against the log."""
    store = TableStore(spark, target)
    messages = read_log(spark, data_dir)
    topics = shop_model().topics
    with store.transaction() as staging_transaction, get_lake_store(
        spark, store.root
    ).transaction() as lake_transaction:
        loads = (stage_messages, staging_transaction), (
            append_to_lake,
            lake_transaction,
        )
        run_all(
            spark,
            *(
                partial(loader, transaction, messages, topics)
                for loader, transaction in loads
            ),
        )
    return reconcile_store(spark, data_dir, store.root, baseline)


def reconcile_extract_with_log(
    spark: SparkSession,
    data_dir: str,
    log_start: datetime = LOG_START,
    extracted_at: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Compare the shipments extract with the log's state at extraction time to find lost, late or rejected changes."""
    shipments_df = read_table(spark, data_dir, "shipments")
    return reconcile_shipments(
        shipments_df, read_log(spark, data_dir), log_start, extracted_at
    )
