"""Migrate a satellite from a legacy vault maintained in a SQL database by a row-by-row loader."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tidevault.model import Model, Satellite
from tidevault.quality.constraints import ConstraintError
from tidevault.sources.tables import read_log
from tidevault.storage.scratch import materialize, scratch_scope
from tidevault.storage.store import TableStore
from tidevault.vault.loader import CUTOVERS_KEY, load_tables
from tidevault.vault.merging import PARTITION_BY
from tidevault.vault.satellites import MIGRATED_PARTITION, build_inherited_versions


def import_satellite(
    store: TableStore,
    satellite: Satellite,
    legacy_rows: DataFrame,
    parents: DataFrame,
    serial_id: str,
    takeover: datetime,
) -> None:
    """Import a legacy satellite's versions, preserving order, attributes and `hash_diff`. Reimporting is a no-op.

    `legacy_rows` has the parent's hash key, `source_system_id`, `effective_from`, `hash_diff`, the attributes, and a
    `serial_id` column that breaks ties between versions with the same timestamp. `parents` maps each hash key to its
    business keys. Later loads apply only changes that arrive at or after the cutover time, `takeover`. The legacy
    table has no delete flag, so no version is imported as deleted.
    """
    if not satellite.raw_hash:
        raise ValueError(
            f"declare {satellite.name} with raw_hash, or every migrated row would look changed"
        )
    parent = satellite.parent
    with scratch_scope(store.spark), store.transaction() as transaction:
        cutovers = transaction.marks.get(CUTOVERS_KEY, {})
        if satellite.name in cutovers:
            return
        if satellite.name in transaction.tables:
            raise ValueError(
                f"{satellite.name} has been loaded already, so it can't be imported"
            )
        with_business_keys = legacy_rows.join(
            parents.select(parent.id_column, *parent.key_columns).distinct(),
            parent.id_column,
            "left",
        )
        rows = materialize(
            with_business_keys.selectExpr(
                *(
                    f"CAST(`{hub.key.name}` AS {hub.key.type.sql_type})"
                    for hub in parent.hubs
                ),
                *(
                    f"CAST({name} AS BIGINT)"
                    for name in ("source_system_id", "hash_diff")
                ),
                "CAST(effective_from AS TIMESTAMP_NTZ)",
                "string(NULL) AS topic",
                f"{MIGRATED_PARTITION} AS kafka_partition",
                f"bigint(`{serial_id}`) AS kafka_offset",
                "false AS is_deleted",
                *(
                    f"CAST(`{field.name}` AS {field.type.sql_type})"
                    for field in satellite.attributes
                ),
            )
        )
        if not rows.where(isnull(parent.key_columns[0])).isEmpty():
            raise ConstraintError(
                f"some rows of the old {satellite.name} have no parent"
            )
        transaction.append(
            satellite.name, build_inherited_versions(rows, satellite), PARTITION_BY
        )
        transaction.marks[CUTOVERS_KEY] = cutovers | {
            satellite.name: takeover.isoformat()
        }


def apply_log_to_imported_satellite(
    store: TableStore, messages: DataFrame, model: Model, satellite_name: str
) -> DataFrame:
    """Apply the log to an imported satellite and return its versions with an `origin` of `migrated` or `log`."""
    origin = when(col("kafka_partition") == MIGRATED_PARTITION, "migrated").otherwise(
        "log"
    )
    return (
        load_tables(store, messages, model, [satellite_name])
        .read(satellite_name)
        .withColumn("origin", origin)
    )


def migrate_satellite(
    spark: SparkSession,
    data_dir: str,
    target: str,
    model: Model,
    satellite: str,
    old_table: str,
    parent_table: str,
    serial_id: str,
    takeover: datetime,
) -> DataFrame:
    """Import a satellite from catalog tables, then apply the log. Unchanged rows do not create new versions."""
    store = TableStore(spark, target)
    legacy_rows = spark.table(old_table)
    parents = spark.table(parent_table)
    import_satellite(
        store, model.target(satellite), legacy_rows, parents, serial_id, takeover
    )
    return apply_log_to_imported_satellite(
        store, read_log(spark, data_dir), model, satellite
    )
