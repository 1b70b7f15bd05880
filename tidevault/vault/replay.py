"""Replay quarantined changes against a model with relaxed attribute types."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidevault.cdc.messages import MESSAGE_ID_COLUMNS, in_topics
from tidevault.cdc.quarantine import QUARANTINE
from tidevault.functions.field_types import Decimal, FieldType, FormattedText, Text
from tidevault.model import Model, Satellite, shop_model
from tidevault.operators.parallel import for_each
from tidevault.operators.rows import semi_join, anti_join
from tidevault.storage.scratch import materialize, scratch_scope
from tidevault.storage.store import TableStore, Transaction
from tidevault.vault.loader import (
    materialize_classified_messages,
    merge_satellites,
    queue_messages,
)
from tidevault.vault.loads import vault_load_any_config
from tidevault.vault.merging import adopt_types
from tidevault.vault.reading import get_all_versions

# Maps the decimal type of the log's amounts to the wider type used in the source databases.
_WIDER_TYPES = {Decimal(10, 2): Decimal(12, 2)}


def relax_attribute_types(model: Model) -> Model:
    """Return the model with wider amounts and no length or format limits on text attributes. Keys keep their types."""

    def relax_type(field_type: FieldType) -> FieldType:
        return (
            Text()
            if isinstance(field_type, Text | FormattedText)
            else _WIDER_TYPES.get(field_type, field_type)
        )

    def relax_satellite(satellite: Satellite) -> Satellite:
        attributes = (
            replace(field, type=relax_type(field.type))
            for field in satellite.attributes
        )
        return replace(satellite, attributes=tuple(attributes))

    return Model(
        tuple(
            replace(table, satellites=tuple(map(relax_satellite, table.satellites)))
            for table in model.tables
        )
    )


def replay_invalid_changes(transaction: Transaction, model: Model) -> None:
    """Load the `invalid_field` changes that the model now accepts. The rest stay quarantined with their reason."""
    quarantined = transaction.read(QUARANTINE)
    is_retryable = (col("reason") == "invalid_field") & in_topics(model.topics)
    transaction.replace(QUARANTINE, quarantined.where(~is_retryable))
    for_each(transaction.spark, model.satellites, partial(adopt_types, transaction))
    reclassified = materialize_classified_messages(
        quarantined.where(is_retryable).drop("reason", "bad_fields"), model
    )
    queue_messages(transaction, reclassified, model)
    merge_satellites(transaction, model)


def replay_quarantine(
    spark: SparkSession,
    data_dir: str | None,
    target: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Merge the quarantined changes that a relaxed model accepts, in their original order, and return all versions.

    Runs on the vault at `target`. If `data_dir` is given, the shop vault is first loaded from its log. `model`
    defaults to the shop model with `relax_attribute_types` applied. A version's `origin` is `replayed`, `kept`, or
    `revealed` if its change previously duplicated its predecessor and now follows a replayed change.
    """
    model = model or relax_attribute_types(shop_model())
    store = TableStore(spark, target)
    if data_dir:
        vault_load_any_config(spark, data_dir, store.root, shop_model())
    with scratch_scope(spark), store.transaction() as transaction:
        replay_invalid_changes(transaction, model)
    base_snapshot = transaction.base
    released_messages = anti_join(
        base_snapshot.read(QUARANTINE), transaction.read(QUARANTINE), MESSAGE_ID_COLUMNS
    )
    return with_origins(
        get_all_versions(transaction, model),
        get_all_versions(base_snapshot, model),
        released_messages,
    ).drop(*MESSAGE_ID_COLUMNS)


def with_origins(
    versions_after: DataFrame, versions_before: DataFrame, released_messages: DataFrame
) -> DataFrame:
    """Add an `origin` column to the output of `get_all_versions` after a replay of `released_messages`.

    A `revealed` version can only follow a replayed one, so only histories with a replayed version are compared
    with `versions_before`.
    """
    history_key = ["parent_key", "product_sku", "satellite"]
    version_key = [*reversed(MESSAGE_ID_COLUMNS), "satellite"]
    replayed_ids = materialize(
        released_messages.select(*MESSAGE_ID_COLUMNS, lit("replayed").alias("origin"))
    )
    affected_histories = materialize(
        versions_after.join(replayed_ids, list(MESSAGE_ID_COLUMNS), "left_semi")
        .select(history_key)
        .distinct()
    )
    new_versions = anti_join(
        semi_join(versions_after, affected_histories, history_key),
        semi_join(versions_before, affected_histories, history_key),
        version_key,
    )
    new_versions = materialize(
        new_versions.select(version_key)
        .join(replayed_ids, list(MESSAGE_ID_COLUMNS), "left")
        .fillna("revealed", "origin")
    )
    return (
        versions_after.join(new_versions, version_key, "left")
        .fillna("kept", "origin")
        .select(*versions_after.columns, "origin")
    )
