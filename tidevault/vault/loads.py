"""Jobs that load the shop vault, or individual vault tables, from the archived log.

Each job writes to the store at `target`. Rerunning a job on the same store adds only new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidevault.cdc.changes import get_change_history
from tidevault.cdc.messages import service_name
from tidevault.cdc.staging import stage_messages
from tidevault.model import Hub, Link, Model, bundled_model, shop_model
from tidevault.operators.rows import union_all
from tidevault.sources.tables import read_log
from tidevault.storage.store import TableStore
from tidevault.vault.loader import load_staged, load_tables, register_sources
from tidevault.vault.reading import Vault, get_table_counts
from tidevault.vault.satellites import (
    build_candidates,
    build_versions_with_absorbed_changes,
)
from tidevault.vault.source_systems import SOURCE_SYSTEM

VERSION_COLUMNS = (
    "version",
    "effective_from",
    "effective_to",
    "is_current",
    "is_deleted",
)
TRACKED_PRODUCT_ATTRIBUTES = ("price", "is_active", "product_name")


def open_shop_vault(
    spark: SparkSession,
    data_dir: str | None,
    target: str | None,
    table_names: Sequence[str],
) -> Vault:
    """Open the shop vault at `target`. If `data_dir` is given, first load the named tables from its log."""
    if not data_dir and not target:
        raise ValueError("name a log to load, a target that holds a vault, or both")
    store = TableStore(spark, target)
    if data_dir:
        load_tables(store, read_log(spark, data_dir), shop_model(), table_names)
    return Vault(store.snapshot(), shop_model())


def vault_load_any_config(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Stage the log, load the vault and return row counts per table. Defaults to the bundled marketing model."""
    model = model or bundled_model("marketing")
    store = TableStore(spark, target)
    with store.transaction() as transaction:
        stage_messages(transaction, read_log(spark, data_dir), model.topics)
        load_staged(transaction, model)
    return get_table_counts(store.snapshot(), model)


def vault_load_lean_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the shop vault with tracked attributes and insert-only event satellites, and return row counts per table."""
    return vault_load_any_config(
        spark, data_dir, target, bundled_model("shop", "lean_history")
    )


def hub_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Load every hub from all topics that reference its entity, keeping the first occurrence of each business key."""
    model, store = model or shop_model(), TableStore(spark, target)
    with store.transaction() as transaction:
        register_sources(transaction, model)
    snapshot = load_tables(
        store, read_log(spark, data_dir), model, [hub.name for hub in model.hubs]
    )

    def select_hub_rows(hub: Hub) -> DataFrame:
        return snapshot.read(hub.name).selectExpr(
            f"'{hub.name}' AS hub_name",
            f"CAST(`{hub.key.name}` AS STRING) AS business_key",
            f"{hub.id_column} AS hub_id",
            "source_system_id",
            "first_seen",
        )

    return (
        union_all(map(select_hub_rows, model.hubs))
        .join(snapshot.read(SOURCE_SYSTEM), "source_system_id", "left")
        .select(
            "hub_name",
            "business_key",
            "hub_id",
            "source_code",
            "source_system_id",
            "first_seen",
        )
    )


def link_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the shop's links, each between two hubs. Links are insert-only, so key pairs are never removed."""
    model = shop_model()
    vault = open_shop_vault(
        spark, data_dir, target, [link.name for link in model.links]
    )

    def select_link_rows(link: Link) -> DataFrame:
        left, right = link.hubs
        return vault.read(link.name).selectExpr(
            f"'{link.name}' AS link_name",
            f"{link.id_column} AS link_id",
            f"{left.id_column} AS left_hub_id",
            f"{right.id_column} AS right_hub_id",
            "source_system_id",
            "first_seen",
        )

    return union_all(map(select_link_rows, model.links))


def sat_order_scd2(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load orders as SCD Type 2: a change to any attribute opens a new version and closes the previous one."""
    satellite = shop_model().target("sat_order_details")
    versions = open_shop_vault(spark, data_dir, target, [satellite.name]).read(
        satellite.name
    )
    return versions.select(
        "order_external_id",
        *VERSION_COLUMNS,
        "hub_order_id",
        "hash_diff",
        *satellite.attribute_names,
    )


def sat_order_item_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Version order lines on the order-product link. Lines with the same order and product share a history."""
    satellite = shop_model().target("sat_order_item_details")
    versions = open_shop_vault(spark, data_dir, target, [satellite.name]).read(
        satellite.name
    )
    return versions.select(
        *satellite.parent.key_columns, *VERSION_COLUMNS, *satellite.attribute_names
    )


def sat_product_tracked(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tracked: Sequence[str] = TRACKED_PRODUCT_ATTRIBUTES,
) -> DataFrame:
    """Rebuild product versions on the tracked attributes only, and count the changes absorbed by each version."""
    table = shop_model().table("products")
    satellite = replace(
        table.satellites[0], name="sat_product_tracked", tracked=tuple(tracked)
    )
    changes = build_candidates(
        get_change_history(
            read_log(spark, data_dir), table, *satellite.attribute_names
        ),
        satellite,
    )
    versions = TableStore(spark, target).publish(
        satellite.name, build_versions_with_absorbed_changes(changes, satellite)
    )
    output_attributes = (
        "price",
        "is_active",
        "product_name",
        "category",
        "brand",
        "weight_grams",
    )
    return versions.select(
        "product_sku", *VERSION_COLUMNS, *output_attributes, "absorbed_changes"
    )


def sat_multi_source(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load order status from two services into one satellite, with a separate history per service."""
    model = bundled_model("order_status")
    table_names = [table.name for table in model.targets]
    versions = load_tables(
        TableStore(spark, target), read_log(spark, data_dir), model, table_names
    ).read("sat_order_status")
    source = service_name().alias("source_code")
    return versions.select(
        "order_external_id",
        source,
        "version",
        "source_system_id",
        *VERSION_COLUMNS[1:],
        "status",
    )


def sat_movement_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load shipment scans into an insert-only satellite, one row per distinct scan. Rows are never end-dated."""
    table = shop_model().table("shipment_movements")
    satellite = replace(
        table.satellites[0], name="sat_movement_history", insert_only=True
    )
    model = Model((replace(table, satellites=(satellite,)),))
    snapshot = load_tables(
        TableStore(spark, target), read_log(spark, data_dir), model, [satellite.name]
    )
    return snapshot.read(satellite.name).select(
        "shipment_external_id",
        col("version").alias("entry_no"),
        col("effective_from").alias("loaded_from"),
        *satellite.attribute_names,
    )
