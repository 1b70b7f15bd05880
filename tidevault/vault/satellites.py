"""Satellites: the attribute history of each parent, versioned with set-based operations rather than per message.

History is tracked per parent and source system. A change opens a new version if it is the first in its history, or
if a compared attribute or the delete flag differs from the previous change. Changes apply in arrival order, and a
version is effective from the arrival time of the change that opened it, so versions depend only on the change log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tidevault.cdc.decoding import presence_flag_column
from tidevault.cdc.messages import MESSAGE_ID_COLUMNS
from tidevault.cdc.raw_hashes import raw_hash_column
from tidevault.functions.hashing import content_hash
from tidevault.model import Satellite
from tidevault.operators.rows import (
    all_not_null,
    first_per_key,
    filter_new_rows,
    union_all,
    semi_join,
)
from tidevault.operators.timeline import (
    Timeline,
    next_row,
    position,
    running_sum,
    total,
)
from tidevault.storage.scratch import materialize
from tidevault.vault.keys import LOAD_TIME_SQL, SOURCE_ID_SQL, parent_hash_key

# Sentinel Kafka partitions for versions with no source message. These sort before all message-based versions.
EXTRACT_PARTITION = -1
MIGRATED_PARTITION = -2

_CHANGE_ORDER_COLUMNS = ("effective_from", *MESSAGE_ID_COLUMNS)
_NULL_TIMESTAMP_SQL = "CAST(NULL AS TIMESTAMP_NTZ)"


def get_history_key(satellite: Satellite) -> list[str]:
    """Return the columns that identify a history, using business keys because hash keys can collide."""
    return [*satellite.parent.key_columns, "source_system_id"]


def build_candidates(changes: DataFrame, satellite: Satellite) -> DataFrame:
    """Build candidate versions from the changes in one source table that apply to the satellite."""
    relevant_changes = changes.where(all_not_null(*satellite.parent.key_columns))
    if satellite.only_when_sent:
        relevant_changes = relevant_changes.where(presence_flag_column(satellite))
    return relevant_changes.select(
        *satellite.parent.key_columns,
        expr(SOURCE_ID_SQL),
        col("kafka_ts").alias("effective_from"),
        *MESSAGE_ID_COLUMNS,
        "is_deleted",
        *satellite.attribute_names,
        # Keep hash_diff last: Catalyst doubles the constraints it tracks for each input aliased after it.
        (
            col(raw_hash_column(satellite))
            if satellite.raw_hash
            else typed_hash_diff(satellite)
        ).alias("hash_diff"),
    )


def typed_hash_diff(satellite: Satellite) -> Column:
    """Return the hash diff of the compared attributes' decoded values and the delete flag."""
    return content_hash([*satellite.compared_names, "is_deleted"])


def versions(history: DataFrame, satellite: Satellite) -> DataFrame:
    """Build the full satellite from all of its candidate rows (see `build_candidates`)."""
    return _assign_versions(
        _build_timeline(history, satellite).changes_in("hash_diff"), satellite
    )


def build_inherited_versions(candidates: DataFrame, satellite: Satellite) -> DataFrame:
    """Build a version for every row, skipping change detection. Expects the `build_candidates` schema."""
    return _assign_versions(_build_timeline(candidates, satellite), satellite)


def _assign_versions(timeline: Timeline, satellite: Satellite) -> DataFrame:
    return _to_satellite_schema(
        timeline.scan(version=position(), _next=next_row("effective_from")).rows,
        satellite,
    )


def build_first_versions(candidates: DataFrame, satellite: Satellite) -> DataFrame:
    """Build satellite rows for histories that have exactly one candidate row each."""
    return _to_satellite_schema(
        candidates.withColumn("version", lit(1)), satellite, end=_NULL_TIMESTAMP_SQL
    )


def build_versions_with_absorbed_changes(
    history: DataFrame, satellite: Satellite
) -> DataFrame:
    """Build the same rows as `versions`, counting each version's no-op changes in `absorbed_changes`."""
    versioned_timeline = (
        _build_timeline(history, satellite)
        .scan(_change=position(), _changes=total(lit(1)))
        .changes_in("hash_diff")
        .scan(version=position(), _next=next_row("effective_from", "_change"))
    )
    absorbed_changes_sql = (
        "coalesce(_next._change - 1, _changes) - _change AS absorbed_changes"
    )
    return _to_satellite_schema(
        versioned_timeline.rows, satellite, absorbed_changes_sql
    )


def build_tail_versions(
    tails: DataFrame, satellite: Satellite, row_count: int | None = None
) -> DataFrame:
    """Build versions for the most recent rows of each history. Each tail starts with a stored `version`, if any."""
    version_increment = expr("IF(before IS NULL, coalesce(_stored, 1), 1)")
    versioned_timeline = (
        _build_timeline(
            tails.withColumnRenamed("version", "_stored"), satellite, row_count
        )
        .changes_in("hash_diff")
        .scan(version=running_sum(version_increment), _next=next_row("effective_from"))
    )
    return _to_satellite_schema(versioned_timeline.rows, satellite)


def get_new_facts(
    candidates: DataFrame, satellite: Satellite, stored: DataFrame | None = None
) -> DataFrame:
    """Return the rows to append to an insert-only satellite: deduplicated candidate facts not yet stored.

    Deletes are ignored. `version` numbers the facts in each history in first-seen order.
    """
    history_key = get_history_key(satellite)
    fact_key = [*history_key, *satellite.compared_names]
    facts = first_per_key(
        candidates.where("NOT is_deleted"), fact_key, _CHANGE_ORDER_COLUMNS
    )
    facts = materialize(filter_new_rows(facts, stored, fact_key)).withColumn(
        "_step", lit(1)
    )
    if stored is not None:
        # These rows have a null `effective_from`, so they sort first and seed each sum with the max stored version.
        max_versions = (
            semi_join(stored, facts, history_key)
            .groupBy(*history_key)
            .agg(F.max("version").alias("_step"))
        )
        facts = union_all([facts, materialize(max_versions)])
    versioned = (
        Timeline.of(facts, history_key, _CHANGE_ORDER_COLUMNS)
        .scan(version=running_sum(col("_step")))
        .rows
    )
    return _to_satellite_schema(
        versioned.where(all_not_null("effective_from")),
        satellite,
        end=_NULL_TIMESTAMP_SQL,
    )


def with_merge_action(
    before: DataFrame, after: DataFrame, satellite: Satellite
) -> DataFrame:
    """Add each version's `merge_action` (opened, closed or untouched) to the post-load satellite."""
    join_keys = [*get_history_key(satellite), "version"]
    action_sql = """CASE WHEN _was_current IS NULL THEN 'opened'
                     WHEN _was_current AND NOT is_current THEN 'closed' ELSE 'untouched' END"""
    joined = after.join(
        before.select(*join_keys, col("is_current").alias("_was_current")),
        join_keys,
        "left",
    )
    return joined.withColumn("merge_action", expr(action_sql)).drop("_was_current")


def _build_timeline(
    candidates: DataFrame, satellite: Satellite, row_count: int | None = None
) -> Timeline:
    candidates = candidates.withColumn(
        "_is_logged", col("kafka_partition") > EXTRACT_PARTITION
    )
    return Timeline.of(
        candidates,
        get_history_key(satellite),
        ["_is_logged", *_CHANGE_ORDER_COLUMNS],
        row_count,
    )


def _to_satellite_schema(
    df: DataFrame,
    satellite: Satellite,
    *extra_exprs: str,
    end: str = "_next.effective_from",
) -> DataFrame:
    """Project versioned candidates onto the satellite schema, including each row's source message ID."""
    return df.select("*", parent_hash_key(satellite.parent)).selectExpr(
        satellite.parent.id_column,
        *(f"`{name}`" for name in get_history_key(satellite)),
        "CAST(version AS INT) AS version",
        "effective_from",
        f"{end} AS effective_to",
        f"{end} IS NULL AS is_current",
        "is_deleted",
        "hash_diff",
        *(f"`{name}`" for name in satellite.attribute_names),
        *extra_exprs,
        *MESSAGE_ID_COLUMNS,
        LOAD_TIME_SQL,
    )
