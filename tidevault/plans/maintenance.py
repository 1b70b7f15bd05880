"""Maintenance jobs for an existing store, run between or concurrently with the regular loads."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, zeroifnull

from tidevault.cdc.lake import LAKE_TABLE, compact_lake, get_lake_store
from tidevault.cdc.staging import stage_messages
from tidevault.functions.hashing import register_hash_functions
from tidevault.functions.sql_text import quote_identifier
from tidevault.functions.times import date_range
from tidevault.marts import MARTS
from tidevault.marts.deliveries import DELIVERY_MART
from tidevault.marts.purchases import PURCHASE_MART
from tidevault.model import Model, shop_model
from tidevault.operators.parallel import for_each
from tidevault.operators.rows import union_all
from tidevault.quality.constraints import require_unique
from tidevault.sources.tables import read_log
from tidevault.storage.catalog import publish_in_catalog
from tidevault.storage.store import TableStore
from tidevault.storage.upkeep import merge_folders, find_unreferenced_folders
from tidevault.streaming.state import IncrementalAggregate
from tidevault.vault.fingerprints import register_typed_hashes
from tidevault.vault.loader import backfill_new_tables
from tidevault.vault.reading import Vault, get_table_counts
from tidevault.vault.source_systems import (
    SOURCE_SYSTEM,
    register_source_lookup,
    upsert_sources,
)

# Tables published to other SQL clients, mapped to the (date column, item column, measure) for their control totals.
PUBLISHED_TABLES = {
    LAKE_TABLE: ("kafka_date", "topic", "1"),
    PURCHASE_MART: ("purchase_date", "product_sku", "purchase_qty"),
    DELIVERY_MART: ("shipment_date", "warehouse_code", "total_shipment_qty"),
}


def _get_stores(spark: SparkSession, target: str) -> list[TableStore]:
    return [
        TableStore(spark, target),
        get_lake_store(spark, target),
        TableStore(spark, target).area(MARTS),
    ]


def load_staging(
    spark: SparkSession, data_dir: str, target: str, model: Model | None = None
) -> DataFrame:
    """Load new messages into the staging table, with their payload or parse error, and return them."""
    with TableStore(spark, target).transaction() as transaction:
        return stage_messages(
            transaction, read_log(spark, data_dir), (model or shop_model()).topics
        )


def load_source_systems(
    spark: SparkSession, target: str, model: Model | None = None
) -> DataFrame:
    """Upsert the model's source systems into their dimension table and return the outcome for each row."""
    with TableStore(spark, target).transaction() as transaction:
        return upsert_sources(transaction, (model or shop_model()).sources)


def add_vault_tables(spark: SparkSession, target: str, model: Model) -> DataFrame:
    """Backfill only the model's newly added tables from staging, and return counts for all tables."""
    store = TableStore(spark, target)
    backfill_new_tables(store, model)
    return get_table_counts(store.snapshot(), model)


def compact_lake_days(
    spark: SparkSession,
    target: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compact the small files that streaming writes to the lake, for a range of arrival dates or for all dates."""
    return compact_lake(get_lake_store(spark, target), date_range(first_day, last_day))


def compact_tables(spark: SparkSession, target: str) -> DataFrame:
    """Compact small files in all tables and return the unreferenced folders for a retention job."""
    unreferenced_folders = []
    for store in _get_stores(spark, target):
        with store.transaction() as transaction:
            for_each(
                spark,
                list(transaction.tables),
                partial(merge_folders, transaction, at_least=2),
            )
        unreferenced_folders += find_unreferenced_folders(store.snapshot())
    return spark.createDataFrame(
        [(folder,) for folder in unreferenced_folders], "unused_folder string"
    )


def publish_tables(spark: SparkSession, target: str, database: str) -> DataFrame:
    """Publish the lake and both marts as regular tables in a catalog database. Run after each of their loads."""
    database = quote_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for store in _get_stores(spark, target):
        for name in store.snapshot().tables.keys() & PUBLISHED_TABLES:
            publish_in_catalog(store, name, f"{database}.{name}")
            if name == DELIVERY_MART:
                require_unique(
                    spark.table(f"{database}.{name}"), ["shipment_date", "warehouse_id"]
                )
    return spark.sql(f"SHOW TABLES IN {database}")


def compute_published_totals(spark: SparkSession, database: str) -> DataFrame:
    """Compute daily control totals for the published tables, reading them by name as any SQL client would."""
    return union_all(
        spark.table(f"{quote_identifier(database)}.{name}")
        .groupBy(lit(name).alias("table_name"), col(date_column).alias("day"))
        .agg(
            count_distinct(item_column).alias("items"),
            zeroifnull(F.sum(expr(measure))).alias("total"),
        )
        for name, (date_column, item_column, measure) in PUBLISHED_TABLES.items()
    )


def query_store(
    spark: SparkSession, target: str, sql: str, model: Model | None = None
) -> DataFrame:
    """Run a SQL query against the current snapshot of the store's tables.

    The query can call `hash_key(text)`, `list_hash(array)`, `source_id(code)` and `<satellite>_hash(attributes)`.
    """
    snapshot = TableStore(spark, target).snapshot()
    for area_snapshot in [
        snapshot,
        *(store.snapshot() for store in _get_stores(spark, target)[1:]),
    ]:
        for name in area_snapshot.tables:
            Vault(area_snapshot, model or shop_model()).read(
                name
            ).createOrReplaceTempView(name)
    for aggregate in IncrementalAggregate.all_in(snapshot):
        aggregate.read(snapshot).createOrReplaceTempView(aggregate.name)
    register_hash_functions(spark)
    register_typed_hashes(spark, model or shop_model())
    if SOURCE_SYSTEM in snapshot.tables:
        register_source_lookup(spark)
    return spark.sql(sql)
