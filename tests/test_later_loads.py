"""Tests for incremental loads: late-arriving changes and cost that scales with batch size. All rows are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tests.support.work import measured_work
from tidevault.jobs import JOBS
from tidevault.model import shop_model
from tidevault.operators.parallel import for_each
from tidevault.sources.tables import LOG_TABLE, read_log
from tidevault.storage.store import TableStore
from tidevault.streaming.ingest import (
    cdc_offset_progress,
    land_in_vault,
    vault_load_stream,
)
from tidevault.streaming.runner import StreamSettings
from tidevault.vault.loads import sat_order_scd2
from tidevault.vault.reading import Vault
from tidevault.vault.satellites import with_merge_action

ORDERS = shop_model().only("orders")
SATELLITE = "sat_order_details"
START_TIME = datetime(2025, 1, 1)


def uuid(number):
    return f"{number:08x}-0000-4000-a000-000000000000"


def change(table, order_id, minute, partition=0, **image):
    image = {
        "order_external_id": uuid(order_id),
        "product_sku": f"S{order_id}",
        "order_date": 1750000000,
        **image,
    }
    return {
        "topic": f"order_service.public.{table}",
        "kafka_partition": partition,
        "kafka_offset": minute,
        "kafka_ts": START_TIME + timedelta(minutes=minute),
        "value_bytes": json.dumps({"op": "u", "after": image}).encode(),
    }


def make_rows_for_key(table, key, step):
    """Build the rows for one step of a key's history, independent of the total number of keys."""
    minute = step * 20_000 + key
    if table == LOG_TABLE:
        return [
            change(name, key, minute, status=str(minute), quantity=minute)
            for name in ("orders", "order_items")
        ]
    event_time = START_TIME + timedelta(minutes=minute)
    if table == "shop_orders":
        return [
            {
                "user_external_id": uuid(key),
                "order_date": event_time,
                "total_amount": Decimal(1),
            }
        ]
    return [
        {
            "shipment_external_id": uuid(key),
            "movement_datetime": event_time,
            "movement_id": minute,
        }
    ]


@pytest.fixture
def deliver(odd):
    def write_batch(data_dir, table, rows):
        (table_dir := data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        file_index = len([*table_dir.iterdir()])
        pq.write_table(
            pa.Table.from_pylist(rows, odd.arrow(table).schema),
            table_dir / f"{file_index}.parquet",
        )
        return data_dir

    return write_batch


EARLY_CHANGES = [
    change("orders", 1, 1, status="paid"),
    change("orders", 1, 3, status="paid"),
    change("orders", 2, 4),
]
LATE_CHANGES = [change("orders", 1, 2, partition=1, status="cancelled")]
EXPECTED_HISTORY = [
    (1, "paid", False),
    (2, "cancelled", False),
    (3, "paid", True),
    (1, None, True),
]


def history(satellite_df):
    return satellite_df.select("version", "status", "is_current").collect()


def test_late_batch_restores_previously_deduplicated_change(spark, deliver, tmp_path):
    store = TableStore(spark, tmp_path / "vault")
    sat_order_scd2(
        spark, deliver(tmp_path / "first", LOG_TABLE, EARLY_CHANGES), store.root
    )
    before_df = store.read(SATELLITE)
    after_df = sat_order_scd2(
        spark, deliver(tmp_path / "second", LOG_TABLE, LATE_CHANGES), store.root
    )
    assert_same_rows(history(after_df), EXPECTED_HISTORY)
    merge_actions_df = with_merge_action(
        before_df, store.read(SATELLITE), ORDERS.target(SATELLITE)
    ).select("version", "merge_action")
    assert_same_rows(
        merge_actions_df.collect(),
        [(1, "closed"), (2, "opened"), (3, "opened"), (1, "untouched")],
    )


def test_late_micro_batch_restores_previously_deduplicated_change(
    spark, deliver, tmp_path
):
    for rows in (EARLY_CHANGES, LATE_CHANGES):
        vault_load_stream(
            spark, deliver(tmp_path, LOG_TABLE, rows), tmp_path / "vault", ORDERS
        )
    assert_same_rows(
        history(TableStore(spark, tmp_path / "vault").read(SATELLITE)), EXPECTED_HISTORY
    )


def test_late_change_replaces_identical_version_with_later_timestamp(
    spark, deliver, tmp_path
):
    for minute in (5, 4):
        rows = [
            change("orders", 1, 1, status="new"),
            change("orders", 1, minute, status="paid"),
        ]
        satellite_df = sat_order_scd2(
            spark, deliver(tmp_path / str(minute), LOG_TABLE, rows), tmp_path / "vault"
        )
    assert sorted(
        (row.version, row.effective_from.minute) for row in satellite_df.collect()
    ) == [(1, 1), (2, 4)]


def test_vault_reads_include_unmerged_stream_changes(spark, deliver, tmp_path):
    store = TableStore(spark, tmp_path / "vault")
    for name, rows in {"first": EARLY_CHANGES, "second": LATE_CHANGES}.items():
        with store.transaction() as transaction:
            land_in_vault(
                transaction,
                read_log(spark, deliver(tmp_path / name, LOG_TABLE, rows)),
                ORDERS,
            )
    assert SATELLITE not in transaction.changed_tables()
    assert_same_rows(
        history(Vault(store.snapshot(), ORDERS).read(SATELLITE)), EXPECTED_HISTORY
    )


@pytest.mark.parametrize(
    ("name", "table", "options"),
    [
        (
            "vault_load_stream",
            LOG_TABLE,
            {"model": shop_model().only("orders", "order_items")},
        ),
        ("lake_ingest_stream", LOG_TABLE, {}),
        ("stream_purchase_totals", LOG_TABLE, {}),
        ("stream_cohort_retention", "shop_orders", {}),
        ("stream_stalled_shipments", "shipment_movements", {}),
    ],
)
def test_shuffle_for_batch_with_late_row_does_not_scale_with_store_size(
    spark, deliver, tmp_path, name, table, options
):
    def measure_shuffled_rows(key_count):
        data_dir = tmp_path / str(key_count)
        initial_rows = [
            row
            for step in (1, 2, 3)
            for key in range(key_count)
            for row in make_rows_for_key(table, key, step)
        ]
        for rows in (initial_rows[:20], initial_rows[20:]):
            deliver(data_dir, table, rows)
        JOBS[name](
            spark,
            data_dir,
            data_dir / "store",
            settings=StreamSettings(max_files=1),
            **options,
        )
        batch = [row for key in range(250) for row in make_rows_for_key(table, key, 4)]
        deliver(data_dir, table, [*batch, *make_rows_for_key(table, 299, 0)])
        with measured_work(spark, data_dir / "work") as metrics:
            JOBS[name](spark, data_dir, data_dir / "store", **options)
        return metrics["shuffled_rows"]

    small_store_shuffle, large_store_shuffle = for_each(
        spark, [1000, 10_000], measure_shuffled_rows
    )
    assert 0 < large_store_shuffle <= 1.5 * small_store_shuffle < 10_000


def test_batch_with_all_topics_has_bounded_spark_job_count(spark, odd, tmp_path):
    store = TableStore(spark, tmp_path / "vault")
    log_df = read_log(spark, odd.folder)
    with store.transaction() as transaction:
        land_in_vault(transaction, log_df.where("kafka_offset % 2 = 0"), shop_model())
    with measured_work(
        spark, tmp_path / "work"
    ) as metrics, store.transaction() as transaction:
        land_in_vault(transaction, log_df, shop_model())
    assert 0 < metrics["jobs"] <= 55


def test_rejects_new_checkpoint_for_populated_store(spark, odd, tmp_path):
    original_rows = cdc_offset_progress(spark, odd.folder, tmp_path / "store").collect()
    with pytest.raises(Exception, match="another checkpoint"):
        cdc_offset_progress(
            spark,
            odd.folder,
            tmp_path / "store",
            settings=StreamSettings(str(tmp_path / "new")),
        )
    assert_same_rows(
        cdc_offset_progress(spark, odd.folder, tmp_path / "store").collect(),
        original_rows,
    )
