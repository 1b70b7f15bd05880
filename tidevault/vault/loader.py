"""Load every hub, link and satellite of a model in a single transaction.

Hash keys are derived from business keys, so the tables have no load dependencies and are loaded in parallel.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidevault.cdc.changes import (
    classify_messages,
    decode_changes,
    decoded_columns,
    select_table_rows,
)
from tidevault.cdc.messages import event_time, in_topics
from tidevault.cdc.quarantine import quarantine
from tidevault.cdc.staging import LAST_RUN_TABLE, read_staged_messages
from tidevault.functions.times import instant
from tidevault.model import Model, Satellite, Target
from tidevault.operators.parallel import for_each, run_all
from tidevault.operators.rows import union_all
from tidevault.storage.scratch import materialize, scratch_scope
from tidevault.storage.store import Snapshot, TableStore, Transaction
from tidevault.vault.keys import load_keys
from tidevault.vault.merging import (
    merge_changes,
    get_pending_table_name,
    queue_changes,
    filter_new_changes,
)
from tidevault.vault.satellites import build_candidates
from tidevault.vault.source_systems import upsert_sources

# Keys in `transaction.marks`: the last staging run loaded into the vault, the last registered sources, and the
# timestamps from which the log applies to each seeded topic and each migrated satellite.
LOADED_RUN = "vault_run"
_REGISTERED_SOURCES_KEY = "registered_sources"
_SEED_CUTOFFS_KEY = "seeded_at"
CUTOVERS_KEY = "taken_over_at"


def load_changes(
    transaction: Transaction,
    changes: DataFrame,
    model: Model,
    targets: Sequence[Target],
    queue: bool = False,
) -> None:
    """Apply decoded changes, as returned by `decode_changes`, to the target tables.

    Changes may be late or redelivered. Those already covered by a seed or a migrated satellite are skipped. If
    `queue` is set, satellite changes are left pending for `merge_satellites`.
    """
    seed_cutoffs = transaction.marks.get(_SEED_CUTOFFS_KEY, {})
    for cutoff in set(seed_cutoffs.values()):
        is_seeded = in_topics(
            [topic for topic in seed_cutoffs if seed_cutoffs[topic] == cutoff]
        )
        changes = changes.where(
            ~is_seeded | (event_time() >= instant(datetime.fromisoformat(cutoff)))
        )

    def load_satellite(satellite: Satellite) -> None:
        candidates = union_all(
            build_candidates(select_table_rows(changes, table), satellite)
            for table in model.feeds(satellite)
        )
        if cutover := transaction.marks.get(CUTOVERS_KEY, {}).get(satellite.name):
            candidates = candidates.where(
                col("effective_from") >= instant(datetime.fromisoformat(cutover))
            )
        if queue:
            queue_changes(transaction, candidates, satellite)
        else:
            merge_changes(
                transaction,
                satellite,
                filter_new_changes(transaction, candidates, satellite),
            )

    hubs_and_links = [target for target in targets if not isinstance(target, Satellite)]
    satellite_loads = (
        partial(load_satellite, target)
        for target in targets
        if isinstance(target, Satellite)
    )
    run_all(
        transaction.spark,
        partial(load_keys, transaction, changes, model, hubs_and_links),
        *satellite_loads,
    )


def set_seed_cutoff(
    transaction: Transaction, topics: Sequence[str], cutoff: datetime
) -> None:
    """Make later loads skip the topics' changes with an event time before `cutoff`. Existing cutoffs are preserved."""
    transaction.marks[_SEED_CUTOFFS_KEY] = dict.fromkeys(
        topics, cutoff.isoformat()
    ) | transaction.marks.get(_SEED_CUTOFFS_KEY, {})


def merge_satellites(
    transaction: Transaction, model: Model, min_ratio: float = 0.0, min_bytes: int = 0
) -> None:
    """Merge each satellite's pending changes if they exceed both `min_ratio` of its size and `min_bytes`."""

    def get_table_size(name: str) -> int:
        return sum(transaction.folders(name).values())

    to_merge = [
        sat
        for sat in model.satellites
        if get_table_size(get_pending_table_name(sat))
        > max(min_ratio * get_table_size(sat.name), min_bytes)
    ]
    for_each(transaction.spark, to_merge, partial(merge_changes, transaction))


def load_tables(
    store: TableStore, messages: DataFrame, model: Model, table_names: Sequence[str]
) -> Snapshot:
    """Load the named vault tables directly from messages, decoding only their source topics."""
    targets = [model.target(name) for name in table_names]
    source_model = Model(
        tuple(
            dict.fromkeys(table for target in targets for table in model.feeds(target))
        )
    )
    satellites = [target for target in targets if isinstance(target, Satellite)]
    with scratch_scope(store.spark), store.transaction() as transaction:
        load_changes(
            transaction,
            decode_changes(messages, source_model, satellites),
            source_model,
            targets,
        )
    return store.snapshot()


def register_sources(transaction: Transaction, model: Model) -> None:
    """Upsert the model's sources into the source system dimension, unless unchanged since the last registration."""
    registrations = [
        [source.code, source.name, source.description] for source in model.sources
    ]
    if transaction.marks.get(_REGISTERED_SOURCES_KEY) != registrations:
        upsert_sources(transaction, model.sources)
        transaction.marks[_REGISTERED_SOURCES_KEY] = registrations


def load_staged(transaction: Transaction, model: Model) -> None:
    """Load newly staged messages into the vault and quarantine the invalid ones."""
    with scratch_scope(transaction.spark):
        queue_staged_messages(transaction, model)
        merge_satellites(transaction, model)


def queue_staged_messages(
    transaction: Transaction, model: Model, messages: DataFrame | None = None
) -> None:
    """Load newly staged messages like `load_staged`, but without merging the satellites.

    If the last staging run's rows are passed as `messages`, staging is read only if other runs also need loading.
    """
    last_loaded_run = transaction.marks.get(LOADED_RUN, 0)
    if messages is None or last_loaded_run + 1 != transaction.marks[LAST_RUN_TABLE]:
        messages = read_staged_messages(transaction).where(
            col("load_run") > last_loaded_run
        )
    queue_messages(transaction, materialize_classified_messages(messages, model), model)
    transaction.marks[LOADED_RUN] = transaction.marks[LAST_RUN_TABLE]


def materialize_classified_messages(messages: DataFrame, model: Model) -> DataFrame:
    """Materialize the `classify_messages` columns needed by the vault and the quarantine.

    Staged messages are already ordered by topic.
    """
    return materialize(
        classify_messages(messages, model).selectExpr(
            *(f"`{name}`" for name in decoded_columns(model)),
            "is_valid",
            "reason",
            "bad_fields",
            *(
                f"IF(reason IS NULL, NULL, {name}) AS {name}"
                for name in ("key_bytes", "value_bytes")
            ),
        )
    )


def queue_messages(
    transaction: Transaction, classified: DataFrame, model: Model
) -> None:
    """Route messages to their topics' target tables or to the quarantine.

    `classified` is the output of `materialize_classified_messages` and must not contain duplicates.
    """
    topics = {
        topic
        for (topic,) in classified.where("is_valid")
        .select("topic")
        .distinct()
        .collect()
    }
    targets_to_load = [
        target
        for target in model.targets
        if _needs_load(transaction, model, target, topics)
    ]
    run_all(
        transaction.spark,
        partial(
            load_changes,
            transaction,
            classified.where("is_valid"),
            model,
            targets_to_load,
            queue=True,
        ),
        partial(quarantine, transaction, classified),
        partial(register_sources, transaction, model),
    )


def _needs_load(
    snapshot: Snapshot, model: Model, target: Target, topics: Collection[str]
) -> bool:
    return target.name not in snapshot.tables or any(
        table.topic in topics for table in model.feeds(target)
    )


def backfill_new_tables(store: TableStore, model: Model) -> list[str]:
    """Backfill tables newly added to the model from all staged messages, and return their names.

    Existing vault tables are neither read nor written.
    """
    snapshot = store.snapshot()
    missing_tables = [
        target.name for target in model.targets if target.name not in snapshot.tables
    ]
    if missing_tables:
        load_tables(store, read_staged_messages(snapshot), model, missing_tables)
    return missing_tables
