"""Test vault loading across runs: incremental loads, replays, failures, seeding and new satellites."""

import shutil
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support.arrivals import crash_at_commit
from tests.support.compare import assert_same_rows, parse_json_value
from tests.support.expected_vault import all_versions, hash_key
from tidevault.cdc.staging import STAGING_TABLE
from tidevault.functions.times import instant
from tidevault.model import Source, bundled_model, shop_model
from tidevault.plans.maintenance import (
    add_vault_tables,
    load_source_systems,
    load_staging,
)
from tidevault.sources.tables import read_log
from tidevault.storage.store import TableStore
from tidevault.streaming.ingest import vault_seed_then_stream
from tidevault.vault.bulk import REJECTED_VALUES, vault_bulk_load
from tidevault.vault.loader import load_tables
from tidevault.vault.loads import VERSION_COLUMNS, sat_order_scd2, vault_load_any_config
from tidevault.vault.migration import migrate_satellite
from tidevault.vault.source_systems import upsert_sources, with_source_id


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


def test_incremental_loads_match_full_load_and_replay_is_noop(harsh_spark, odd):
    model = bundled_model("shop", "lean_history")
    log_df = read_log(harsh_spark, odd.folder)
    names = [
        "hub_warehouse",
        "link_shipment_order",
        "sat_shipment_details",
        "sat_shipment_movements",
    ]
    is_early = col("kafka_ts") < instant(datetime(2025, 6, 16, 3))
    full_load = load_tables(TableStore(harsh_spark), log_df, model, names)
    incremental_load = TableStore(harsh_spark)
    for messages in (log_df.where(is_early), log_df.where(~is_early), log_df):
        load_tables(incremental_load, messages, model, names)
    assert incremental_load.snapshot().number == 2
    for name in names:
        assert_same_rows(
            *(
                tables.read(name).drop("loaded_at").collect()
                for tables in (incremental_load, full_load)
            )
        )


def test_failed_merge_leaves_satellite_unchanged(store, odd):
    log_df = read_log(store.spark, odd.folder)
    name = "sat_user_details"
    before = (
        load_tables(store, log_df.where("kafka_partition = 0"), shop_model(), [name])
        .read(name)
        .collect()
    )
    with crash_at_commit(store.root, after=False):
        load_tables(store, log_df, shop_model(), [name])
    assert_same_rows(store.read(name).collect(), before)
    merged_df = (
        load_tables(store, log_df, shop_model(), [name])
        .read(name)
        .select("user_external_id", *VERSION_COLUMNS)
    )
    assert_same_rows(
        merged_df.collect(), (version.head for version in all_versions(odd, "users"))
    )


@pytest.mark.parametrize("job", [sat_order_scd2])
def test_hash_diff_maps_one_to_one_to_content(job, tables, result):
    content_columns = [
        "is_deleted",
        *shop_model().target("sat_order_details").attribute_names,
    ]
    pairs = {
        (row["hash_diff"], tuple(row[name] for name in content_columns))
        for row in result.to_pylist()
    }
    assert (
        len(pairs)
        == len({hash_diff for hash_diff, _ in pairs})
        == len({values for _, values in pairs})
    )


def test_staged_rows_include_payload_and_load_run(store, odd):
    for model in (shop_model().only("orders"), shop_model()):
        load_staging(store.spark, odd.folder, store.root, model)
    staged = (
        (*row[:3], parse_json_value(row.payload_json), row.op, row.load_run)
        for row in store.read(STAGING_TABLE).collect()
    )
    assert_same_rows(
        staged,
        (
            (*m.id, m.payload or None, m.op, 2 - (m.table.name == "orders"))
            for m in odd.messages
        ),
    )


def test_bulk_load_reports_decimal_overflow(spark, odd, tmp_path):
    shutil.copytree(odd.folder, folder := tmp_path / "data")
    overflow_rows = [
        {"product_sku": "dear", "product_id": 7, "price": Decimal("1234567890.12")}
    ]
    pq.write_table(
        pa.Table.from_pylist(overflow_rows, odd.arrow("products").schema),
        folder / "products.parquet",
    )
    vault_bulk_load(spark, folder, tmp_path / "vault")
    rejected_df = TableStore(spark, tmp_path / "vault").read(REJECTED_VALUES)
    assert rejected_df.collect() == [
        ("order_service.public.products", 7, "price", "1234567890.12")
    ]


def test_migrated_satellite_matches_full_load(store, odd):
    session = store.spark.newSession()
    name = "sat_user_details"
    cutover = datetime(2025, 6, 16, 3)
    model = bundled_model("shop", "migrated_users")
    log_df = read_log(session, odd.folder)
    legacy = load_tables(
        TableStore(session),
        log_df.where(col("kafka_ts") < instant(cutover)),
        model,
        [name, "hub_user"],
    )
    legacy.read(name).drop("user_external_id", "is_deleted", "topic").createTempView(
        "old_details"
    )
    legacy.read("hub_user").createTempView("old_users")
    legacy_options = {
        "old_table": "old_details",
        "parent_table": "old_users",
        "serial_id": "version",
    }
    for _ in range(2):
        migrated_df = migrate_satellite(
            session,
            odd.folder,
            store.root,
            model,
            name,
            takeover=cutover,
            **legacy_options,
        )
    assert store.snapshot().number == 2
    columns = ["user_external_id", *VERSION_COLUMNS[:-1], "hash_diff", "email"]
    expected_df = load_tables(TableStore(session), log_df, model, [name]).read(name)
    assert_same_rows(
        migrated_df.select(columns).collect(), expected_df.select(columns).collect()
    )


def test_bulk_load_keeps_latest_row_per_parent_and_is_idempotent(store, odd):
    for _ in range(2):
        vault_bulk_load(store.spark, odd.folder, store.root)
    assert store.snapshot().number == 1
    key_columns = "order_external_id", "product_sku"
    items = sorted(
        odd.rows("order_items", *key_columns), key=lambda item: item["order_item_id"]
    )
    latest_quantities = {
        tuple(item[name] for name in key_columns): item["quantity"] for item in items
    }
    seeded_df = store.read("sat_order_item_details").select(
        *key_columns, "quantity", "is_current"
    )
    assert_same_rows(
        seeded_df.collect(),
        ((*key, quantity, True) for key, quantity in latest_quantities.items()),
    )


def test_new_satellite_is_backfilled_without_modifying_other_tables(store, odd):
    vault_load_any_config(
        store.spark, odd.folder, store.root, shop_model().only("orders")
    )
    before = store.snapshot().tables
    add_vault_tables(
        store.spark, store.root, bundled_model("shop", "sales_channel").only("orders")
    )
    after = store.snapshot().tables
    assert after == before | {
        name: after[name] for name in ("sat_order_channel", "sat_order_channel_changes")
    }
    changes = [
        change
        for change in odd.valid("orders")
        if change.parent and "sales_channel" in change.image
    ]
    expected = {change.parent[0]: change.image["sales_channel"] for change in changes}
    current_df = (
        store.read("sat_order_channel")
        .where("is_current")
        .select("order_external_id", "sales_channel")
    )
    assert_same_rows(current_df.collect(), expected.items())


def test_source_upsert_updates_row_and_preserves_id_and_created_at(store):
    initial_rows = {
        row.source_code: row
        for row in load_source_systems(store.spark, store.root).collect()
    }
    with store.transaction() as transaction:
        dimension_df = upsert_sources(
            transaction, [Source("user_service", "Accounts"), Source("crm", "CRM")]
        )
    rows = {row.source_code: row for row in dimension_df.collect()}
    old = initial_rows["user_service"]
    new = rows["user_service"]
    assert (new.source_name, new.source_description, new.created_at) == (
        "Accounts",
        None,
        old.created_at,
    )
    assert new.updated_at > old.updated_at
    assert [rows[code].action for code in ("user_service", "crm", "order_service")] == [
        "updated",
        "inserted",
        "kept",
    ]
    codes_df = store.spark.sql("SELECT explode(array('crm', 'CRM')) AS code")
    assert dict(with_source_id(codes_df, col("code"), dimension_df).collect()) == {
        "crm": hash_key("crm"),
        "CRM": None,
    }
