"""Seeds a vault from full table extracts, covering history that the log no longer retains."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from tidevault.cdc.changes import select_table_rows
from tidevault.cdc.messages import ARRIVAL_ORDER
from tidevault.cdc.quarantine import quarantine
from tidevault.functions.sql_text import struct_sql
from tidevault.functions.times import instant
from tidevault.model import Field, Hub, Link, Model, Satellite, SourceTable, shop_model
from tidevault.operators.parallel import run_all
from tidevault.operators.rows import last_per_key, union_all, anti_join
from tidevault.sources.tables import EXTRACTED_AT, SERIAL_IDS, read_table
from tidevault.storage.scratch import materialize, scratch_scope
from tidevault.storage.store import Snapshot, TableStore, Transaction
from tidevault.vault.keys import load_keys
from tidevault.vault.loader import (
    materialize_classified_messages,
    register_sources,
    set_seed_cutoff,
)
from tidevault.vault.merging import PARTITION_BY, merge_changes
from tidevault.vault.satellites import (
    EXTRACT_PARTITION,
    build_candidates,
    build_first_versions,
    get_history_key,
)

REJECTED_VALUES = "seed_rejected_values"
# Extract names that differ from their source table's name.
EXTRACT_NAMES = {"users": "shop_users", "orders": "shop_orders"}
# The source tables that describe an entity or an order line.
ENTITY_TABLES = "users user_addresses products orders order_items shipments warehouses pickup_points".split()


def read_extracts(
    spark: SparkSession, data_dir: str, model: Model, extracted_at: datetime
) -> dict[SourceTable, DataFrame]:
    """Read each available extract, treating every row as a message at `extracted_at` with its serial id as offset."""
    extract_names = {
        table: EXTRACT_NAMES.get(table.name, table.name) for table in model.tables
    }
    return {
        table: read_table(spark, data_dir, name).select(
            lit(table.topic).alias("topic"),
            lit(EXTRACT_PARTITION).alias("kafka_partition"),
            col(SERIAL_IDS[name]).alias("kafka_offset"),
            instant(extracted_at).alias("kafka_ts"),
            struct("*").alias("row"),
        )
        for table, name in extract_names.items()
        if name in SERIAL_IDS
    }


def seed_unvalidated(
    transaction: Transaction, extracts: Mapping[SourceTable, DataFrame]
) -> None:
    """Seed the vault from the output of `read_extracts` without validating keys or strings.

    A number that overflows its attribute's type is stored as null in the satellite and recorded in `REJECTED_VALUES`.
    """

    def cast_columns(table: SourceTable, df: DataFrame) -> DataFrame:
        def build_key_sql(names: tuple[str, ...]) -> str:
            present_columns = (
                f"row.`{name}`"
                for name in names
                if name in df.schema["row"].dataType.names
            )
            return f"coalesce({', '.join([*present_columns, 'NULL'])})"

        return df.selectExpr(
            "*",
            "false AS is_deleted",
            *(
                f"CAST({build_key_sql(k.names)} AS {k.hub.key.type.sql_type}) AS `{k.hub.key.name}`"
                for k in table.keys
            ),
            *(
                f"try_cast(row.`{attr.member}` AS {attr.type.sql_type}) AS `{attr.name}`"
                for attr in table.attributes
            ),
        )

    def get_rejected_values(table: SourceTable, df: DataFrame) -> DataFrame:
        fields = table.attributes
        pairs = (
            f"'{attr.member}', IF(`{attr.name}` IS NULL, string(row.`{attr.member}`), NULL)"
            for attr in fields
        )
        unpivot_sql = f"stack({len(fields)}, {', '.join(pairs)}) AS (field, value)"
        return df.selectExpr("topic", "kafka_offset AS serial_id", unpivot_sql).where(
            "value IS NOT NULL"
        )

    changes = {table: cast_columns(table, df) for table, df in extracts.items()}
    rejected = union_all(
        get_rejected_values(table, df) for table, df in changes.items()
    )
    rejected = anti_join(
        rejected, transaction.read_if_exists(REJECTED_VALUES), rejected.columns
    )
    run_all(
        transaction.spark,
        partial(_seed, transaction, changes),
        partial(transaction.append, REJECTED_VALUES, rejected),
    )


def seed_validated(
    transaction: Transaction, extracts: Mapping[SourceTable, DataFrame]
) -> None:
    """Seed the vault from the output of `read_extracts`, using the same validation rules as the change log.

    A row with any invalid value is quarantined in full. Rows are validated in their native types; only those that
    fail are serialized as messages for the decoder to classify.
    """
    validated = {table: _validate_rows(df, table) for table, df in extracts.items()}
    envelope = struct(lit("r").alias("op"), col("row").alias("after"))
    payload = to_json(
        envelope, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    ).cast("binary")
    message_columns = [
        *ARRIVAL_ORDER,
        lit(None).cast("binary").alias("key_bytes"),
        payload.alias("value_bytes"),
    ]
    failed_rows = materialize(
        union_all(
            df.where("NOT _fits").select(message_columns) for df in validated.values()
        )
    )
    classified = materialize_classified_messages(failed_rows, Model(tuple(extracts)))

    def get_valid_rows(table: SourceTable) -> DataFrame:
        passed_rows = (
            validated[table]
            .where("_fits")
            .selectExpr(*ARRIVAL_ORDER, "false AS is_deleted", "_typed.*")
        )
        return union_all(
            [passed_rows, select_table_rows(classified.where("is_valid"), table)]
        )

    changes = {table: get_valid_rows(table) for table in extracts}
    run_all(
        transaction.spark,
        partial(_seed, transaction, changes),
        partial(quarantine, transaction, classified),
    )


def _validate_rows(df: DataFrame, table: SourceTable) -> DataFrame:
    """Add a `_typed` struct of cast keys and attributes, and a `_fits` flag, to each extract row.

    `_fits` requires that no value is lost in casting and that all parent keys are non-null.
    """
    source_types = {
        column.name: column.dataType.simpleString()
        for column in df.schema["row"].dataType
    }

    def build_cast_sql(field: Field) -> str:
        value_sql = field.type.from_column(
            f"row.`{field.member}`", source_types.get(field.member, "void")
        )
        return f"CAST({value_sql} AS {field.type.sql_type})"

    cast_exprs = {
        key.hub.key.name: f"coalesce({', '.join(map(build_cast_sql, key.fields))})"
        for key in table.keys
    }
    cast_exprs |= {field.name: build_cast_sql(field) for field in table.attributes}
    present_fields = (field for field in table.fields if field.member in source_types)
    checks = [
        f"(row.`{field.member}` IS NULL OR {build_cast_sql(field)} IS NOT NULL)"
        for field in present_fields
    ]
    checks += [f"{cast_exprs[key]} IS NOT NULL" for key in table.parent.key_columns]
    needs_json = any(
        satellite.raw_hash or satellite.only_when_sent for satellite in table.satellites
    )
    is_valid_sql = "false" if needs_json else " AND ".join(checks)
    return df.selectExpr(
        "*", f"{struct_sql(cast_exprs)} AS _typed", f"{is_valid_sql} AS _fits"
    )


def _seed(transaction: Transaction, changes: Mapping[SourceTable, DataFrame]) -> None:
    """Load hubs, links and initial satellite versions.

    Rows are deduplicated per parent, keeping the one with the highest serial id. Parents that already have a
    version are skipped, so seeding is idempotent.
    """
    model = Model(tuple(changes))

    def seed_satellite(satellite: Satellite) -> None:
        key = get_history_key(satellite)
        candidates = (
            build_candidates(changes[table], satellite)
            for table in model.feeds(satellite)
        )
        merge_changes(transaction, satellite)
        latest = last_per_key(union_all(candidates), key, ["kafka_offset"])
        new_rows = anti_join(latest, transaction.read_if_exists(satellite.name), key)
        transaction.append(
            satellite.name, build_first_versions(new_rows, satellite), PARTITION_BY
        )

    key_occurrences = union_all(
        df.select("topic", "kafka_ts", *table.key_columns)
        for table, df in changes.items()
    )
    run_all(
        transaction.spark,
        partial(
            load_keys, transaction, key_occurrences, model, [*model.hubs, *model.links]
        ),
        partial(register_sources, transaction, model),
        *(partial(seed_satellite, satellite) for satellite in model.satellites),
    )


def compute_key_checksums(snapshot: Snapshot, model: Model) -> DataFrame:
    """Return the row count and exact sum of hub ids for each hub and link, for reconciling two vaults."""

    def compute_checksum(target: Hub | Link) -> DataFrame:
        id_sum_sql = " + ".join(
            f"CAST({hub.id_column} AS DECIMAL(28, 0))" for hub in target.hubs
        )
        return snapshot.read(target.name).selectExpr(
            f"'{target.name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({id_sum_sql}), 0) AS key_sum",
        )

    return union_all(map(compute_checksum, [*model.hubs, *model.links]))


def vault_bulk_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    extracted_at: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Seed the shop's vault from its extracts and return checksums of the hubs and links."""
    model = shop_model().only(*ENTITY_TABLES)
    store = TableStore(spark, target)
    with scratch_scope(spark), store.transaction() as transaction:
        seed_unvalidated(
            transaction, read_extracts(spark, data_dir, model, extracted_at)
        )
        set_seed_cutoff(transaction, model.topics, extracted_at)
    return compute_key_checksums(store.snapshot(), model)
