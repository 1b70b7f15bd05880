"""Satellite storage and incremental merges, whose cost scales with the incoming changes.

A satellite has three tables:

- `<name>` holds the versions, partitioned by `is_current` so that marts scan only the current ones.
- `<name>_changes` holds every merged change. A change that produced no version may still open one when a lagging
  partition delivers an earlier change.
- `<name>_pending` holds changes waiting to be merged. A streaming micro-batch only appends to it.

A merge recomputes versions only for histories with new changes, starting from each one's earliest new change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DecimalType

from tidevault.cdc.messages import MESSAGE_ID_COLUMNS
from tidevault.functions.times import instant
from tidevault.model import Satellite
from tidevault.operators.rows import filter_new_rows, union_all, anti_join
from tidevault.storage.scratch import materialize
from tidevault.storage.store import Snapshot, Transaction, row_folder
from tidevault.vault.satellites import (
    build_tail_versions,
    get_history_key,
    get_new_facts,
    typed_hash_diff,
    versions,
)

PARTITION_BY = ["is_current"]
# Decimals up to this precision are stored and hashed as their unscaled integer.
_LONG_DIGITS = 18


def get_changes_table_name(satellite: Satellite) -> str:
    return f"{satellite.name}_changes"


def get_pending_table_name(satellite: Satellite) -> str:
    return f"{satellite.name}_pending"


def read_satellite(snapshot: Snapshot, satellite: Satellite) -> DataFrame:
    """Read the satellite with its pending changes merged on read. If there are none, this is a plain scan."""
    if not snapshot.folders(get_pending_table_name(satellite)):
        return snapshot.read(satellite.name)
    merged_changes = snapshot.read_if_exists(get_changes_table_name(satellite))
    rows, stale_folders = _compute_merge(
        snapshot,
        satellite,
        snapshot.read(get_pending_table_name(satellite)),
        merged_changes,
    )
    return union_all(
        [
            snapshot.read(
                satellite.name, snapshot.folders(satellite.name).keys() - stale_folders
            ),
            rows,
        ]
    )


def filter_new_changes(
    snapshot: Snapshot, candidates: DataFrame, satellite: Satellite
) -> DataFrame:
    """Deduplicate the candidates and drop those already merged or pending for the satellite."""
    existing_changes = [
        snapshot.read(name)
        for name in (
            get_changes_table_name(satellite),
            get_pending_table_name(satellite),
        )
        if snapshot.folders(name)
    ]
    return filter_new_rows(
        candidates,
        union_all(existing_changes) if existing_changes else None,
        MESSAGE_ID_COLUMNS,
    ).distinct()


def queue_changes(
    transaction: Transaction, unseen: DataFrame, satellite: Satellite
) -> None:
    """Queue changes for a later merge. If the satellite does not exist yet, merge immediately to create it."""
    if satellite.name in transaction.tables:
        transaction.append(get_pending_table_name(satellite), unseen)
    else:
        merge_changes(transaction, satellite, unseen)


def merge_changes(
    transaction: Transaction, satellite: Satellite, unseen: DataFrame | None = None
) -> None:
    """Merge the pending changes and any in `unseen`, rewriting only the folders that contain affected versions."""
    pending_table = get_pending_table_name(satellite)
    if transaction.folders(pending_table):
        unseen = union_all([transaction.read(pending_table), unseen])
        transaction.clear(pending_table)
    if unseen is not None:
        merged_changes = transaction.read_if_exists(get_changes_table_name(satellite))
        if not satellite.insert_only:
            unseen = transaction.append(get_changes_table_name(satellite), unseen)
        rows, stale_folders = _compute_merge(
            transaction, satellite, unseen, merged_changes
        )
        if rows is not None:
            transaction.append(
                satellite.name, rows, PARTITION_BY, replacing=stale_folders
            )


def adopt_types(transaction: Transaction, satellite: Satellite) -> None:
    """Cast a stored satellite's attributes to the model's current types. Raises if a value does not fit.

    Rows are rewritten unless the only change is a storage-compatible increase in decimal precision.
    """
    casts = {
        field.name: col(field.name).cast(field.type.sql_type)
        for field in satellite.attributes
    }
    for name in (
        satellite.name,
        get_changes_table_name(satellite),
        get_pending_table_name(satellite),
    ):
        if (stored := transaction.read_if_exists(name)) is None:
            continue
        rows = stored.withColumns(casts)
        if rows.dtypes == stored.dtypes:
            continue
        if all(
            _is_storage_compatible(column.dataType, rows.schema[column.name].dataType)
            for column in stored.schema
        ):
            transaction.widen(name, rows.schema)
        else:
            rows = (
                rows
                if satellite.raw_hash
                else rows.withColumn("hash_diff", typed_hash_diff(satellite))
            )
            transaction.replace(name, rows, transaction.tables[name].partition_by)


def _is_storage_compatible(old_type: DataType, new_type: DataType) -> bool:
    """Return whether files and hashes written with the old type remain valid for the new type."""
    if (
        isinstance(old_type, DecimalType)
        and isinstance(new_type, DecimalType)
        and old_type != new_type
    ):
        return (
            old_type.scale == new_type.scale
            and old_type.precision < new_type.precision <= _LONG_DIGITS
        )
    return old_type == new_type


def _compute_merge(
    snapshot: Snapshot,
    satellite: Satellite,
    unseen: DataFrame,
    merged_changes: DataFrame | None,
) -> tuple[DataFrame | None, list[str]]:
    """Return the rows to write to the satellite for the new changes, and the folders those rows replace."""
    if satellite.insert_only:
        return (
            get_new_facts(unseen, satellite, snapshot.read_if_exists(satellite.name)),
            [],
        )
    if not snapshot.folders(satellite.name):
        return versions(unseen, satellite), []
    if not (
        earliest_change := unseen.select("effective_from")
        .orderBy("effective_from")
        .first()
    ):
        return None, []
    stored = snapshot.read(satellite.name).withColumn("_folder", row_folder())
    stored = stored.select(*unseen.columns, "version", "effective_to", "_folder")
    replayable_changes = merged_changes and merged_changes.withColumn(
        "effective_to", col("effective_from")
    )
    tails = materialize(
        _get_history_tails(
            unseen,
            union_all([stored, replayable_changes]),
            get_history_key(satellite),
            instant(earliest_change[0]),
        )
    )
    folder_row_counts = dict(tails.groupBy("_folder").count().collect())
    stale_folders = [folder for folder in folder_row_counts if folder]
    stale_versions = tails.where("version IS NOT NULL")
    unchanged_versions = anti_join(
        snapshot.read(satellite.name, stale_folders),
        stale_versions,
        [*get_history_key(satellite), "version"],
    )
    return (
        union_all(
            [
                unchanged_versions,
                build_tail_versions(tails, satellite, sum(folder_row_counts.values())),
            ]
        ),
        stale_folders,
    )


def _get_history_tails(
    unseen: DataFrame, stored: DataFrame, key_columns: list[str], earliest_ts: Column
) -> DataFrame:
    """Return the new changes plus each affected history's stored versions and changes from its first new change on.

    For a history whose changes arrive in order, this adds only its current version.
    """
    start_times = unseen.groupBy(key_columns).agg(
        F.min("effective_from").alias("_since")
    )
    effective_to = col("effective_to")
    recent_rows = stored.where(
        effective_to.isNull() | (effective_to >= earliest_ts)
    ).join(start_times, key_columns)
    return union_all(
        [
            unseen,
            recent_rows.where(
                effective_to.isNull() | (effective_to >= col("_since"))
            ).drop("_since", "effective_to"),
        ]
    )
