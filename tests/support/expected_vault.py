"""Brute-force reference implementations of the vault jobs that apply changes sequentially."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise, product
from typing import NamedTuple

from tests.support.compare import Expected
from tests.support.dataset import group_by_key
from tests.support.log_reading import ENTITIES, LINKS, TABLES, Message

ENTITY_TABLES = (
    "users",
    "user_addresses",
    "products",
    "orders",
    "shipments",
    "warehouses",
    "pickup_points",
)


def hash_key(text):
    return int.from_bytes(hashlib.md5(text.encode()).digest()[:8], signed=True)


class Version(NamedTuple):
    number: int
    start: datetime
    end: datetime | None
    change: Message
    absorbed: int

    @property
    def head(self):
        return (
            *self.change.parent,
            self.number,
            self.start,
            self.end,
            self.end is None,
            self.change.is_delete,
        )


def versions(changes, compared=lambda m: m.content, get_timestamp=lambda m: m.kafka_ts):
    runs = [list(run) for _, run in groupby(changes, compared)]
    starts = [*(get_timestamp(run[0]) for run in runs), None]
    return [
        Version(n + 1, starts[n], starts[n + 1], run[0], len(run) - 1)
        for n, run in enumerate(runs)
    ]


def all_versions(data, table, **options):
    return [
        version
        for changes in data.histories(table).values()
        for version in versions(changes, **options)
    ]


def _group_key_references(data):
    refs = (
        (f"hub_{entity}", key, m)
        for m in data.valid()
        for entity, key in m.keys.items()
        if key is not None
    )
    return {
        key: [m for *_, m in group]
        for key, group in group_by_key(refs, lambda ref: ref[:2]).items()
    }


def hubs(data):
    for (hub, key), (first, *_) in _group_key_references(data).items():
        yield hub, key, hash_key(key), first.service, hash_key(
            first.service
        ), first.kafka_ts


def links(data):
    for entities in LINKS:
        for pair, (first, *_) in data.pairs(*entities).items():
            parents = [
                {"h": f"hub_{entity}", "v": key}
                for entity, key in sorted(zip(entities, pair, strict=True))
            ]
            hash_inputs = json.dumps(parents, separators=",:"), *pair, first.service
            yield "_".join(["link", *entities]), *map(
                hash_key, hash_inputs
            ), first.kafka_ts


def table_counts(data):
    keys_by_hub = group_by_key(_group_key_references(data), lambda ref: ref[0])
    for entity in ENTITIES:
        yield f"hub_{entity}", len(keys_by_hub.get(f"hub_{entity}", [])), None, None
    for entities in LINKS:
        yield "_".join(["link", *entities]), len(data.pairs(*entities)), None, None
    for table in TABLES:
        rows = all_versions(data, table.name)
        yield table.satellite, len(rows), sum(v.end is None for v in rows), sum(
            v.change.is_delete for v in rows
        )


def lean_table_counts(data):
    tracked_columns = {
        "users": "status email phone",
        "products": "price is_active product_name",
        "orders": "status payment_status total_amount",
        "warehouses": "is_active max_capacity_cubic_meters manager_name",
        "pickup_points": "is_active max_capacity_packages",
        "shipments": "status actual_delivery_date",
    }
    counts = {name: row for name, *row in table_counts(data)}
    for table in TABLES:
        if names := tracked_columns.get(table.name):
            rows = all_versions(
                data,
                table.name,
                compared=lambda m, names=names: (m.is_delete, m.pick(names)),
            )
            counts[table.satellite] = (
                len(rows),
                sum(v.end is None for v in rows),
                sum(v.change.is_delete for v in rows),
            )
        elif table.name.endswith(("history", "movements")):
            facts = {
                (m.parent, m.content)
                for m in data.valid(table.name)
                if m.parent and not m.is_delete
            }
            counts[table.satellite] = len(facts), len(facts), 0
    return [(name, *row) for name, row in counts.items()]


def order_versions(data):
    for v in all_versions(data, "orders"):
        yield *v.head, hash_key(v.change.parent[0]), True, *v.change.values.values()


def line_versions(data):
    return [
        (*v.head, *v.change.values.values()) for v in all_versions(data, "order_items")
    ]


def product_versions(data):
    tracked_columns = "price is_active product_name"
    for v in all_versions(
        data, "products", compared=lambda m: (m.is_delete, m.pick(tracked_columns))
    ):
        yield *v.head, *v.change.pick(
            f"{tracked_columns} category brand weight_grams"
        ), v.absorbed


def movement_history(data):
    for (shipment,), changes in data.histories("shipment_movements").items():
        facts = group_by_key(
            (m for m in changes if not m.is_delete), lambda m: m.content
        )
        for number, (first, *_) in enumerate(facts.values(), 1):
            yield shipment, number, first.kafka_ts, *first.values.values()


def restated_orders(data):
    tracked_columns = "status payment_status total_amount"
    for (order,), changes in data.histories("orders").items():
        by_event_time = sorted(changes, key=lambda m: m.time)
        for v in versions(
            by_event_time,
            lambda m: (m.is_delete, m.pick(tracked_columns)),
            lambda m: m.time,
        ):
            yield order, v.number, v.start, v.end, v.change.is_delete, *v.change.pick(
                tracked_columns
            )


def current_users(data):
    for v in all_versions(data, "users"):
        if v.end is None:
            yield *v.change.parent, *v.change.values.values(), v.change.is_delete, v.start, v.number


def order_backlog(data):
    """Recount non-deleted orders by status at the end of each day."""
    rows, counts = all_versions(data, "orders"), Counter()
    days = [v.start.toordinal() for v in rows]
    for day in map(
        date.fromordinal, range(min(days, default=1), max(days, default=0) + 1)
    ):
        latest = {v.change.parent: v.change for v in rows if v.start.date() <= day}
        previous, counts = counts, Counter(
            m.values["status"] for m in latest.values() if not m.is_delete
        )
        yield from (
            (day, status, counts[status] - previous[status], counts[status])
            for status in {*previous, *counts}
        )


def raw_hashes(data):
    for m in data.valid("users"):
        if m.parent:
            raw_values = [
                *(m.image.get(name) for name in m.table.attributes),
                m.is_delete,
            ]
            yield *m.id, *m.parent, hash_key(json.dumps(raw_values, default=float))


def deletions(data):
    for table in TABLES:
        for parent, changes in data.histories(table.name).items():
            if times := [m.kafka_ts for m in changes if m.is_delete]:
                reinserts = sum(
                    a.is_delete and not b.is_delete for a, b in pairwise(changes)
                )
                yield table.name, *(*parent, None)[:2], len(times), times[0], times[
                    -1
                ], changes[-1].is_delete, reinserts


def stubs(data):
    for (hub, key), changes in _group_key_references(data).items():
        entity_changes = [
            m
            for m in changes
            if m.table.name in ENTITY_TABLES and hub == f"hub_{next(iter(m.keys))}"
        ]
        if refs := (
            changes[: changes.index(entity_changes[0])] if entity_changes else changes
        ):
            yield hub, key, refs[0].kafka_ts, refs[0].table.name, (
                entity_changes[0].kafka_ts if entity_changes else None
            ), len(refs)


def point_in_time(data):
    fields = {
        "shipments": "status",
        "shipment_status_history": "new_status",
        "shipment_movements": "location_code",
    }
    by_shipment = group_by_key(
        (v for table in fields for v in all_versions(data, table)),
        lambda v: v.change.parent[0],
    )
    for (shipment, rows), week in product(by_shipment.items(), range(13)):
        snapshot_ts = datetime(2025, 5, 5) + timedelta(weeks=week)
        if latest := {
            v.change.table.name: v.change for v in rows if v.start <= snapshot_ts
        }:
            starts = (
                latest[table].kafka_ts if table in latest else None for table in fields
            )
            values = (
                latest[table].values[name] if table in latest else None
                for table, name in fields.items()
            )
            yield snapshot_ts, shipment, *starts, *values


def order_bridge(data):
    users = data.partners("order", "user")
    shipments = group_by_key(data.pairs("shipment", "order"), lambda pair: pair[1])
    site_lookups = [
        data.partners("shipment", entity) for entity in ("warehouse", "pickup_point")
    ]
    for order in data.latest("orders"):
        for user, (shipment, _) in product(
            users.get(order, [None]), shipments.get(order, [(None, order)])
        ):
            for warehouse, pickup_point in product(
                *(lookup.get(shipment, [None]) for lookup in site_lookups)
            ):
                yield order, user, shipment, warehouse, pickup_point


def warehouse_spells(data):
    def get_warehouse(change):
        return None if change.is_delete else change.keys["warehouse"]

    for (shipment,), changes in data.histories("shipments").items():
        intervals = [
            v
            for v in versions(changes, get_warehouse)
            if get_warehouse(v.change) is not None
        ]
        for interval_number, v in enumerate(intervals, 1):
            yield shipment, interval_number, get_warehouse(
                v.change
            ), v.start, v.end, v.end is None


def several_partners(data):
    for entities, table in LINKS.items():
        ordered_entities = entities[::-1] if table == "user_addresses" else entities
        pairs = (
            [m.keys[entity] for entity in ordered_entities]
            for m in data.valid(table)
            if table != "order_items"
        )
        for key, group in group_by_key(
            (pair for pair in pairs if None not in pair), lambda pair: pair[0]
        ).items():
            if len(linked_keys := sorted({linked_key for _, linked_key in group})) > 1:
                yield "_".join(["link", *entities]), key, len(
                    linked_keys
                ), linked_keys, group[-1][1]


def content_repeats(data):
    for table in TABLES:
        histories = data.histories(table.name).values()
        contents = [
            [v.change.content for v in versions(changes)] for changes in histories
        ]
        repeats = [
            len(key_contents) - len(set(key_contents)) for key_contents in contents
        ]
        n_changes = sum(map(len, histories))
        n_versions = sum(map(len, contents))
        counts = (
            n_changes,
            len(histories),
            n_versions,
            n_changes - n_versions,
            sum(repeats),
            sum(map(bool, repeats)),
        )
        yield table.satellite, *counts, max(map(len, contents), default=0)


def seeded_keys(data):
    extracts = {"users": "shop_users", "orders": "shop_orders"}
    keys_by_table = {
        table.name: [
            {
                entity: next(row[name] for name in names if name in row)
                for entity, names in table.key_names.items()
            }
            for row in data.rows(extracts.get(table.name, table.name))
        ]
        for table in TABLES
        if table.name in (*ENTITY_TABLES, "order_items")
    }
    for entity in ENTITIES:
        distinct_keys = {
            row.get(entity) for rows in keys_by_table.values() for row in rows
        } - {None}
        yield f"hub_{entity}", len(distinct_keys), sum(map(hash_key, distinct_keys))
    for (left, right), table in LINKS.items():
        pairs = {
            (row[left], row[right])
            for row in keys_by_table[table]
            if None not in (row[left], row[right])
        }
        yield f"link_{left}_{right}", len(pairs), sum(
            hash_key(key) for pair in pairs for key in pair
        )


EXPECTED = {
    "vault_load_stream": Expected(table_counts),
    "vault_load_lean_history": Expected(lean_table_counts),
    "vault_bulk_load": Expected(seeded_keys),
    "hub_load": Expected(hubs),
    "link_load": Expected(links),
    "sat_order_scd2": Expected(
        order_versions, {"hash_diff": lambda value: value is not None}
    ),
    "sat_order_item_versions": Expected(line_versions),
    "sat_product_tracked": Expected(product_versions),
    "sat_movement_history": Expected(movement_history),
    "sat_event_time_restate": Expected(restated_orders),
    "sat_current_state": Expected(current_users),
    "order_backlog_daily": Expected(order_backlog),
    "sat_loader_hash_diff": Expected(raw_hashes),
    "vault_delete_tracking": Expected(deletions),
    "hub_stub_report": Expected(stubs),
    "vault_point_in_time": Expected(point_in_time),
    "vault_order_bridge": Expected(order_bridge),
    "link_effectivity": Expected(warehouse_spells),
    "dq_link_cardinality": Expected(several_partners),
    "dq_sat_content_repeats": Expected(content_repeats),
}
