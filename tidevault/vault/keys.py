"""Hubs and links: insert-only tables of business keys and the relationships between them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tidevault.cdc.decoding import case_by_topic
from tidevault.cdc.messages import SERVICE_SQL
from tidevault.functions.hashing import hash_key_sql, link_key
from tidevault.functions.sql_text import struct_sql
from tidevault.functions.times import NOW_SQL
from tidevault.model import Hub, Link, Model
from tidevault.operators.parallel import for_each
from tidevault.operators.rows import all_not_null, filter_new_rows, union_all
from tidevault.storage.scratch import materialize
from tidevault.storage.store import Transaction

# Audit columns on every vault row: the source system of its topic and the load timestamp.
SOURCE_ID_SQL = f"{hash_key_sql(SERVICE_SQL)} AS source_system_id"
LOAD_TIME_SQL = f"{NOW_SQL} AS loaded_at"


def parent_hash_key(parent: Hub | Link) -> Column:
    """Compute the hash key of a hub or link row from its business key columns."""
    if isinstance(parent, Hub):
        return expr(hash_key_sql(f"`{parent.key.name}`")).alias(parent.id_column)
    return link_key({hub.name: col(hub.key.name) for hub in parent.hubs}).alias(
        parent.id_column
    )


def load_keys(
    transaction: Transaction,
    changes: DataFrame,
    model: Model,
    targets: Sequence[Hub | Link],
) -> None:
    """Insert new business keys into hubs and new key combinations into links, skipping any that contain a null.

    A single query finds the new keys for all targets. A key's first occurrence in `changes` determines its source
    system and `first_seen`. Existing rows are never updated, even if an earlier occurrence is loaded later.
    """
    if not targets:
        return
    key_columns = [
        f"key_{i}" for i in range(max(len(target.hubs) for target in targets))
    ]
    # Put the keys first: sorting is fast when the first column's prefix decides the order, which table names never do.
    group_columns = [*key_columns, "target"]

    def build_key_struct(target: Hub | Link) -> str:
        values = (f"string(`{key}`)" for key in target.key_columns)
        return struct_sql(
            dict(
                zip_longest(key_columns, values, fillvalue="''"),
                target=f"'{target.name}'",
            )
        )

    structs_by_table = {
        table: [
            build_key_struct(target)
            for target in targets
            if table in model.feeds(target)
        ]
        for table in model.tables
    }
    key_array_sql = case_by_topic(
        {
            table: f"array({', '.join(structs)})"
            for table, structs in structs_by_table.items()
            if structs
        }
    )
    occurrences = changes.selectExpr(
        "kafka_ts", "topic", f"inline({key_array_sql})"
    ).where(all_not_null(*group_columns))
    first_occurrences = occurrences.groupBy(group_columns).agg(
        expr("min(struct(kafka_ts, topic)) AS first")
    )
    loaded_targets = [target for target in targets if transaction.folders(target.name)]
    existing_keys = [
        transaction.read(target.name).selectExpr(
            f"inline(array({build_key_struct(target)}))"
        )
        for target in loaded_targets
    ]
    new_keys = materialize(
        filter_new_rows(
            first_occurrences,
            union_all(existing_keys) if existing_keys else None,
            group_columns,
        )
    )
    changed_tables = (
        {name for (name,) in new_keys.select("target").distinct().collect()}
        if existing_keys
        else None
    )
    targets_to_write = [
        target
        for target in targets
        if changed_tables is None
        or target.name in changed_tables
        or target.name not in transaction.tables
    ]
    for_each(
        transaction.spark,
        targets_to_write,
        lambda target: transaction.append(
            target.name, _build_key_rows(new_keys, target)
        ),
    )


def _build_key_rows(new_keys: DataFrame, target: Hub | Link) -> DataFrame:
    """Build the rows to insert into a hub or link.

    Links store business keys alongside the hubs' hash keys, so a row can be identified even if its hub is missing.
    """
    key_exprs = (
        f"CAST(key_{i} AS {hub.key.type.sql_type}) AS `{hub.key.name}`"
        for i, hub in enumerate(target.hubs)
    )
    target_keys = new_keys.where(col("target") == target.name).selectExpr(
        *key_exprs, "first.*"
    )
    return target_keys.select(
        parent_hash_key(target),
        *(parent_hash_key(hub) for hub in target.hubs if hub != target),
        *target.key_columns,
        expr(SOURCE_ID_SQL),
        col("kafka_ts").alias("first_seen"),
        expr(LOAD_TIME_SQL),
    )
