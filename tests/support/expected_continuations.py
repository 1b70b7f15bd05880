"""Brute-force reference implementations of the jobs that resume from an existing vault state."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from tests.support.compare import Expected
from tests.support.dataset import group_by_key
from tests.support.expected_vault import all_versions, hash_key, versions
from tests.support.log_reading import TABLES, JsonFloat, Message, decode, json_text

CUTOVER_TIME = datetime(2025, 7, 1)


def build_version_rows(table, changes, get_origin):
    for parent, history in group_by_key(
        (m for m in changes if m.is_valid and m.parent), lambda m: m.parent
    ).items():
        for v in versions(history):
            non_null_count = sum(
                value is not None for value in v.change.values.values()
            )
            keys = (*parent, None)[:2]
            yield table.satellite, *keys, v.number, v.start, v.end, v.change.is_delete, non_null_count, get_origin(
                v.change
            )


def replayed_versions(data):
    for table in TABLES:
        table_messages = [m for m in data.messages if m.table is table]
        origins = {m.id: "replayed" for m in table_messages if not m.is_valid}
        origins |= {v.change.id: "kept" for v in all_versions(data, table.name)}
        lenient_messages = [
            Message(*m.id, m.kafka_ts, m.key_bytes, m.value_bytes, is_lenient=True)
            for m in table_messages
        ]
        yield from build_version_rows(
            table,
            lenient_messages,
            lambda m, origins=origins: origins.get(m.id, "revealed"),
        )


def extract_to_messages(data, table):
    def to_json_value(value):
        if isinstance(value, date):
            return value.isoformat()
        return JsonFloat(str(value)) if isinstance(value, Decimal) else value

    extract_name = {"users": "shop_users", "orders": "shop_orders"}.get(
        table.name, table.name
    )
    for row in (
        []
        if extract_name in ("user_status_history", "shipment_status_history")
        else data.rows(extract_name)
    ):
        serial_id = next(
            value
            for column, value in row.items()
            if column.endswith("_id") and type(value) is int
        )
        value = json_text(
            {"after": {column: to_json_value(value) for column, value in row.items()}}
        )
        yield Message(table.topic, -1, serial_id, CUTOVER_TIME, None, value.encode())


def seeded_versions(data):
    for table in TABLES:
        extract_messages = sorted(
            extract_to_messages(data, table), key=lambda m: m.kafka_offset
        )
        seeds = {m.parent: m for m in extract_messages if m.is_valid}.values()
        incremental_changes = [
            m for m in data.valid(table.name) if m.time >= CUTOVER_TIME
        ]
        yield from build_version_rows(
            table,
            [*seeds, *incremental_changes],
            lambda m: "seed" if m.kafka_partition < 0 else "log",
        )


def statuses_by_source(data):
    def has_valid_key_and_status(m):
        order, status = (m.image.get(name) for name in ("order_external_id", "status"))
        return (
            order is not None
            and decode(order, "uuid")
            and (status is None or decode(status, "v50") is not None)
        )

    changes = [
        m
        for m in data.messages
        if m.table.name in ("orders", "shipments") and has_valid_key_and_status(m)
    ]
    for (order, source), history in group_by_key(
        changes, lambda m: (m.keys["order"], m.service)
    ).items():
        for v in versions(history, lambda m: (m.is_delete, m.values["status"])):
            state = v.start, v.end, v.end is None, v.change.is_delete
            yield order, source, v.number, hash_key(source), *state, *v.change.pick(
                "status"
            )


def bare_deletes(data):
    for table in TABLES:
        latest_by_key = {}
        latest_by_parent = {}
        content_by_parent = {}
        version_counts = Counter()
        for m in data.valid(table.name):
            if m.parent:
                latest_by_key[m.key_bytes] = latest_by_parent[m.parent] = m
                version_counts[m.parent] += content_by_parent.get(m.parent) != m.content
                content_by_parent[m.parent] = m.content
            elif m.is_delete and not (m.key_bytes and m.key_bytes in latest_by_key):
                yield *m.id, None, None, "unresolved", None
            elif m.is_delete:
                parent = latest_by_key[m.key_bytes].parent
                keys = (*parent, None)[:2]
                if content_by_parent[parent][0]:
                    yield *m.id, *keys, "already_deleted", None
                elif latest_by_parent[parent] is not latest_by_key[m.key_bytes]:
                    yield *m.id, *keys, "superseded", None
                else:
                    content_by_parent[parent] = (True, *content_by_parent[parent][1:])
                    version_counts[parent] += 1
                    yield *m.id, *keys, "applied", version_counts[parent]


EXPECTED = {
    "replay_quarantine": Expected(replayed_versions),
    "vault_seed_then_stream": Expected(seeded_versions),
    "sat_multi_source": Expected(statuses_by_source),
    "vault_resolve_deletes": Expected(bare_deletes),
}
