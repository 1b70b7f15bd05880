"""Resolves and applies key-only ("bare") deletes, which carry only a serial id.

Unless a source table logs full row images, its deletes have no business key and the vault would miss them. The
message key is the serial id, so the parent is resolved from the *predecessor*, the previous change with that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, when

from tidevault.cdc.changes import (
    decoded_columns,
    materialize_by_topic,
    parent_keys,
    get_valid_changes,
)
from tidevault.cdc.messages import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS
from tidevault.model import Model, shop_model
from tidevault.operators.rows import union_all
from tidevault.operators.timeline import Timeline, last_non_null
from tidevault.sources.tables import read_log
from tidevault.storage.scratch import materialize, scratch_scope
from tidevault.storage.store import TableStore
from tidevault.vault.loader import load_changes
from tidevault.vault.reading import get_all_versions

OUTCOMES_TABLE = "bare_delete_outcomes"
_TOPIC_ORDER_COLUMNS = ("kafka_ts", "kafka_partition", "kafka_offset")
_POSITION_SQL = "struct(kafka_partition, kafka_offset)"


def classify_deletes(changes: DataFrame) -> DataFrame:
    """Return the `predecessor`, resolved `parent` and `outcome` of each valid delete that has no `parent`.

    The outcome is `unresolved` if there is no predecessor, `already_deleted` if the parent was deleted earlier,
    `superseded` if another row has updated the parent since the predecessor, and `applied` otherwise. Redelivered
    messages are deduplicated.

    Only changes that share a message key or parent with a key-only delete are sorted.
    """
    df = changes.selectExpr(
        "*", "parent IS NULL AS is_bare", f"{_POSITION_SQL} AS position"
    )
    df = df.where("is_deleted OR NOT is_bare")
    has_key = "(length(key_bytes) > 0) IS TRUE"
    parent_state = expr("IF(is_bare, NULL, struct(position, parent, is_deleted))")
    bare_deletes = materialize(df.where("is_bare").distinct())
    full_changes = df.where("NOT is_bare")
    key_timeline = _build_delete_timeline(
        bare_deletes.where(has_key), full_changes, ["key_bytes", "topic"]
    ).scan(found=last_non_null(parent_state))
    resolutions = union_all(
        [key_timeline.rows, bare_deletes.where(f"NOT {has_key}")]
    ).where("is_bare")
    resolutions = materialize(
        resolutions.selectExpr(
            *ARRIVAL_ORDER, "is_bare", "found.parent", "found.position AS predecessor"
        )
    )

    direct_predecessor = expr("IF(predecessor = latest.position, predecessor, NULL)")
    parent_timeline = (
        _build_delete_timeline(
            resolutions.where("parent IS NOT NULL"),
            full_changes.drop("key_bytes"),
            ["parent", "topic"],
        )
        .scan(latest=last_non_null(parent_state))
        .where("is_bare")
        .scan(taken=last_non_null(direct_predecessor, include_own=False))
    )
    outcome = """CASE WHEN parent IS NULL THEN 'unresolved'
                      WHEN latest.is_deleted OR taken = latest.position THEN 'already_deleted'
                      WHEN predecessor != latest.position THEN 'superseded' ELSE 'applied' END AS outcome"""
    deletes = union_all([parent_timeline.rows, resolutions.where("parent IS NULL")])
    return deletes.selectExpr(*ARRIVAL_ORDER, "predecessor", "parent", outcome)


def _build_delete_timeline(
    deletes: DataFrame, changes: DataFrame, join_keys: list[str]
) -> Timeline:
    """Build an ordered timeline of the deletes and the distinct changes that match them on `join_keys`."""
    matching_changes = materialize(
        changes.join(deletes.select(join_keys), join_keys, "left_semi").distinct()
    )
    return Timeline.of(
        union_all([matching_changes, deletes]), join_keys, _TOPIC_ORDER_COLUMNS
    )


def _enrich_deletes(outcomes: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the applied deletes as change rows, enriched with the keys and attributes of their predecessors."""
    before_images = changes.withColumn("predecessor", expr(_POSITION_SQL)).drop(
        *_TOPIC_ORDER_COLUMNS
    )
    deletes = outcomes.where("outcome = 'applied'").select(
        *ARRIVAL_ORDER, "predecessor"
    )
    overrides = {
        "op": lit("d"),
        "is_deleted": lit(True),
        "event_ts_ms": lit(None).cast("bigint"),
    }
    return (
        deletes.join(before_images, ["topic", "predecessor"])
        .withColumns(overrides)
        .select(changes.columns)
    )


def vault_resolve_deletes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Load the satellites, including resolved key-only deletes, and return the outcome of each key-only delete."""
    model, store = model or shop_model(), TableStore(spark, target)
    parent = when(isnull("reason"), parent_keys(model)).alias("parent")
    with scratch_scope(spark), store.transaction() as transaction:
        valid = get_valid_changes(read_log(spark, data_dir), model).select(
            *decoded_columns(model), "key_bytes", parent
        )
        changes = materialize_by_topic(valid)
        change_keys = changes.select(
            *ARRIVAL_ORDER, "key_bytes", "parent", "is_deleted"
        )
        outcomes = transaction.replace(OUTCOMES_TABLE, classify_deletes(change_keys))
        all_changes = changes.union(
            materialize_by_topic(_enrich_deletes(outcomes, changes))
        )
        load_changes(transaction, all_changes, model, model.satellites)
    first_satellites = [
        table.satellites[0].name for table in model.tables if table.satellites
    ]
    versions = get_all_versions(transaction, model).where(
        col("satellite").isin(first_satellites)
    )
    applied_ids = outcomes.where("outcome = 'applied'").select(*MESSAGE_ID_COLUMNS)
    versions = versions.select(*MESSAGE_ID_COLUMNS, "version").join(
        applied_ids, list(MESSAGE_ID_COLUMNS), "left_semi"
    )
    return outcomes.join(versions, list(MESSAGE_ID_COLUMNS), "left").selectExpr(
        *MESSAGE_ID_COLUMNS,
        "get(parent, 0) AS parent_key",
        "get(parent, 1) AS product_sku",
        "outcome",
        "version",
    )
