"""Expose stored tables to other SQL clients as external Parquet tables in the catalog.

No data is copied: each partition's location is set to its folder and updated on reload.
"""

from __future__ import annotations

from urllib.parse import unquote

from tidevault.functions.sql_text import string_literal
from tidevault.storage.store import Snapshot, TableStore, parse_partition_values
from tidevault.storage.upkeep import compact_partitions

# Table properties that record the source store and the commit that the partitions were last synced to.
_STORE = "tidevault.store"
_COMMIT = "tidevault.commit"


def publish_in_catalog(store: TableStore, name: str, catalog_table: str) -> None:
    """Create `catalog_table` if it doesn't exist and sync it with the stored table's current contents.

    Only changed partitions are updated, each atomically. If interrupted, call again to finish the sync.
    """
    with store.transaction() as transaction:
        compact_partitions(transaction, name)
    spark = store.spark
    snapshot = store.snapshot()
    base_path = f"{store.root}/{name}"
    schema_ddl = snapshot.read(name, ()).schema.toDDL()
    partition_by = snapshot.tables[name].partition_by
    empty_location = string_literal(f"{base_path}/empty")
    store.files.make_folder(f"{base_path}/empty")
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {catalog_table} ({schema_ddl}) USING parquet
        {f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""}
        LOCATION {empty_location} TBLPROPERTIES ('{_STORE}' = {string_literal(store.root)}, '{_COMMIT}' = '0')"""
    )
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {catalog_table}").collect())
    if properties.get(_STORE) != store.root:
        raise ValueError(
            f"{catalog_table} exists and was not published from {store.root}"
        )
    if partition_by:
        _sync_partition_locations(
            snapshot, Snapshot(store, int(properties[_COMMIT])), name, catalog_table
        )
    else:
        locations = (
            string_literal(f"{base_path}/{folder}") for folder in snapshot.folders(name)
        )
        spark.sql(
            f"ALTER TABLE {catalog_table} SET LOCATION {next(locations, empty_location)}"
        )
    spark.sql(
        f"ALTER TABLE {catalog_table} SET TBLPROPERTIES ('{_COMMIT}' = '{snapshot.number}')"
    )
    spark.catalog.refreshTable(catalog_table)


def _sync_partition_locations(
    snapshot: Snapshot, published_snapshot: Snapshot, name: str, catalog_table: str
) -> None:
    spark = snapshot.spark
    partition_by = snapshot.tables[name].partition_by
    folders = {
        parse_partition_values(folder): folder for folder in snapshot.folders(name)
    }
    catalog_partitions = {
        parse_partition_values(f"/{path}")
        for (path,) in spark.sql(f"SHOW PARTITIONS {catalog_table}").collect()
    }

    def partition_clause(values: tuple[str, ...]) -> str:
        pairs = (
            f"{column} = {string_literal(unquote(value))}"
            for column, value in zip(partition_by, values, strict=True)
        )
        return f"PARTITION ({', '.join(pairs)})"

    def location_clause(values: tuple[str, ...]) -> str:
        return "LOCATION " + string_literal(
            f"{snapshot.store.root}/{name}/{folders[values]}"
        )

    if new_partitions := folders.keys() - catalog_partitions:
        spark.sql(
            f"ALTER TABLE {catalog_table} ADD {' '.join(f'{partition_clause(values)} {location_clause(values)}' for values in new_partitions)}"
        )
    for values in folders.keys() & catalog_partitions:
        if folders[values] not in published_snapshot.folders(name):
            spark.sql(
                f"ALTER TABLE {catalog_table} {partition_clause(values)} SET {location_clause(values)}"
            )
    if stale_partitions := catalog_partitions - folders.keys():
        # The table is external, so dropping partitions doesn't delete any files.
        spark.sql(
            f"ALTER TABLE {catalog_table} DROP {', '.join(map(partition_clause, stale_partitions))}"
        )
