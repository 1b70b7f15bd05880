"""Test that streaming matches batch results regardless of micro-batch boundaries, arrival order or interruptions."""

import logging
import time
from datetime import UTC, datetime

import pytest
from tidevault.cdc.lake import LAKE_TABLE
from tidevault.sources.streams import normalize_kafka_records, build_kafka_options
from tidevault.sources.tables import LOG_TABLE, read_table
from tidevault.storage.store import TableStore
from tidevault.streaming.ingest import (
    cdc_offset_progress,
    lake_ingest_stream,
    land_in_lake,
)
from tidevault.streaming.runner import StreamSettings

STREAMED_TABLES = {
    "lake_ingest_stream": LOG_TABLE,
    "vault_load_stream": LOG_TABLE,
    "cdc_offset_progress": LOG_TABLE,
    "stream_topic_throughput": LOG_TABLE,
    "stream_order_dispatch_match": LOG_TABLE,
    "stream_purchase_totals": LOG_TABLE,
    "stream_cohort_retention": "shop_orders",
    "stream_stalled_shipments": "shipment_movements",
    "stream_region_scan_load": "shipment_movements",
}


def test_empty_source_produces_empty_tables(spark, tmp_path):
    (tmp_path / f"{LOG_TABLE}.parquet").mkdir()
    assert lake_ingest_stream(spark, tmp_path).isEmpty()
    assert cdc_offset_progress(spark, tmp_path).isEmpty()


def test_lake_ingest_logs_batches_and_skips_empty_writes(spark, odd, tmp_path, caplog):
    store = TableStore(spark, tmp_path)
    log_df = read_table(spark, odd.folder, LOG_TABLE)
    topics = [odd.messages[0].topic]
    with caplog.at_level(logging.INFO, "tidevault"), store.transaction() as transaction:
        land_in_lake(transaction, log_df, topics)
    summary, *samples = (
        record.getMessage()
        for record in caplog.records
        if record.threadName == "MainThread"
    )
    assert summary == f"appended {store.read(LAKE_TABLE).count()} rows to the lake"
    assert len(samples) == 5
    files = set(tmp_path.rglob("*"))
    assert set(tmp_path.rglob("*.parquet")) == set(
        tmp_path.glob(f"{LAKE_TABLE}/*/kafka_date=*/source_db=*/*.parquet")
    )
    with store.transaction() as transaction:
        land_in_lake(transaction, log_df.limit(0), topics)
    assert set(tmp_path.rglob("*")) == files


def test_normalized_kafka_records_match_archived_log_schema(harsh_spark, odd):
    record = (
        b"k",
        None,
        "a.public.b",
        2,
        2**33,
        datetime(2025, 11, 2, 5, 30, tzinfo=UTC),
    )
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = normalize_kafka_records(harsh_spark.createDataFrame([record], schema))
    assert messages.dtypes == read_table(harsh_spark, odd.folder, LOG_TABLE).dtypes
    assert messages.collect() == [
        ("a.public.b", 2, 2**33, datetime(2025, 11, 2, 5, 30), b"k", None)
    ]


@pytest.mark.parametrize(
    ("settings", "fails"),
    [(StreamSettings(), True), (StreamSettings(skip_expired=True), False)],
)
def test_fail_on_data_loss_is_enabled_unless_skip_expired_is_set(settings, fails):
    # The broker addresses are placeholders; no connection is made.
    assert build_kafka_options(
        "kafka://one:9092,two:9092", ["a", "b"], 500, settings.skip_expired
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "failOnDataLoss": fails,
        "maxOffsetsPerTrigger": 500,
    }
