"""Brute-force reference implementations of the marts and streaming reports that have no reference SQL."""

from __future__ import annotations

import heapq
import re
from collections import Counter
from datetime import date, datetime, time, timedelta
from itertools import pairwise, product
from statistics import fmean

from tests.support.compare import Expected
from tests.support.dataset import group_by_key
from tests.support.expected_vault import versions


def _first_non_null(*values):
    return next(value for value in values if value is not None)


def _sum_or_none(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def _day(moment):
    return moment and moment.date()


def _ranks(values):
    return {value: rank for rank, value in enumerate(sorted(set(values)), 1)}


def purchase_mart(data):
    orders = data.latest("orders")
    products = data.latest("products")

    def get_group_key(line):
        order, sku = line.parent
        name, category, brand = (
            products[sku].pick("product_name category brand")
            if sku in products
            else [None] * 3
        )
        return (
            _day(orders[order].values["order_date"]),
            sku,
            _first_non_null(line.values["product_name_snapshot"], name, sku),
            _first_non_null(
                line.values["product_category_snapshot"], category, "unknown"
            ),
            line.values["product_brand_snapshot"] or brand or "Unknown Supplier",
        )

    groups = group_by_key(
        (
            line
            for line in data.latest("order_items").values()
            if line.parent[0] in orders
        ),
        get_group_key,
    )
    sku_ids = _ranks(group_key[1] for group_key in groups)
    supplier_ids = _ranks(group_key[4] for group_key in groups)
    for (day, sku, name, category, supplier), lines in groups.items():
        quantity, amount = (
            _sum_or_none(line.values[column] for line in lines)
            for column in ("quantity", "total_price")
        )
        avg_price = (
            float(amount) / quantity if quantity and amount is not None else None
        )
        yield day, sku_ids[sku], sku, name, category, supplier_ids[
            supplier
        ], supplier, quantity, amount, avg_price


def purchase_rule_violations(data):
    for key, rows in group_by_key(
        purchase_mart(data), lambda row: (row[0], row[2], row[6])
    ).items():
        violation_counts = {
            "duplicate_key": len(rows) if len(rows) > 1 else 0,
            "null_date": sum(day is None for day, *_ in rows),
            "null_quantity": sum(quantity is None for *_, quantity, _, _ in rows),
            "null_amount": sum(amount is None for *_, amount, _ in rows),
            "zero_quantity": sum(quantity == 0 for *_, quantity, _, _ in rows),
        }
        yield from (
            (*key, rule, count) for rule, count in violation_counts.items() if count
        )


def _is_delayed(shipment):
    dispatch_date, estimated_date, delivery_date = map(
        _day,
        shipment.pick("dispatched_date estimated_delivery_date actual_delivery_date"),
    )
    if not estimated_date:
        return False
    if delivery_date:
        return delivery_date > estimated_date
    return estimated_date < dispatch_date and shipment.values["status"] in (
        "failed_delivery",
        "cancelled",
    )


def delivery_mart(data):
    orders = data.latest("orders")
    warehouses = data.latest("warehouses")
    users_by_order = data.partners("order", "user")
    warehouses_by_shipment = data.partners("shipment", "warehouse")
    orders_by_shipment = data.partners("shipment", "order")
    joined_rows = [
        (shipment.values["dispatched_date"].date(), code, shipment, orders[order], user)
        for key, shipment in data.latest("shipments").items()
        for code, order in product(
            warehouses_by_shipment.get(key, []), orders_by_shipment.get(key, [])
        )
        for user in users_by_order.get(order, [None])
        if shipment.values["dispatched_date"] and order in orders
    ]
    for day, daily_rows in group_by_key(joined_rows, lambda row: row[0]).items():
        warehouse_ids = _ranks(row[1] for row in daily_rows)
        for code, rows in group_by_key(daily_rows, lambda row: row[1]).items():
            _, _, shipments, shipped_orders, customers = zip(*rows, strict=True)
            processing_minutes = [
                (shipment.values["dispatched_date"] - order.values["order_date"])
                / timedelta(minutes=1)
                for shipment, order in zip(shipments, shipped_orders, strict=True)
                if order.values["order_date"]
            ]
            yield (
                day,
                warehouse_ids[code],
                code,
                _first_non_null(
                    (
                        warehouses[code].values["warehouse_name"]
                        if code in warehouses
                        else None
                    ),
                    code,
                ),
                len(set(shipped_orders)),
                sum(shipment.values["package_count"] or 0 for shipment in shipments),
                fmean(processing_minutes) if processing_minutes else None,
                sum(map(_is_delayed, shipments)),
                len(set(customers) - {None}),
            )


def stale_dates(data):
    tracked_columns = "status package_count dispatched_date estimated_delivery_date actual_delivery_date"
    updates = []
    for changes in data.histories("shipments").values():
        previous_day = None
        for v in versions(changes, lambda m: m.pick(tracked_columns)):
            day = _day(v.change.values["dispatched_date"])
            updates += [
                (affected_day, v.change)
                for affected_day in {day, previous_day} - {None}
            ]
            previous_day = day
    for day, daily_updates in group_by_key(updates, lambda update: update[0]).items():
        if late_changes := [
            m
            for _, m in daily_updates
            if m.kafka_ts - timedelta(days=1) > datetime.combine(day, time(3))
        ]:
            yield day, len(late_changes), len({m.parent for m in late_changes}), max(
                m.kafka_ts for m in late_changes
            )


def control_totals(data):
    purchases_by_day = group_by_key(purchase_mart(data), lambda row: row[0])
    warehouse_counts = Counter(r[0] for r in delivery_mart(data))
    for day in (purchases_by_day.keys() | warehouse_counts.keys()) - {None}:
        rows = purchases_by_day.get(day, [])
        quantity, amount = (sum(row[column] or 0 for row in rows) for column in (7, 8))
        yield day, len({row[2] for row in rows}), quantity, amount, warehouse_counts[
            day
        ]


def prices_as_of(data):
    histories = data.histories("products")
    for line in data.rows("order_items"):
        history = (
            histories.get((line["product_sku"],), []) if line["created_at"] else []
        )
        latest = next(
            (m for m in reversed(history) if m.kafka_ts <= line["created_at"]), None
        )
        price, as_of = (
            (latest.values["price"], latest.kafka_ts)
            if latest and not latest.is_delete
            else (None, None)
        )
        price_diff = (
            None if None in (price, line["unit_price"]) else line["unit_price"] - price
        )
        yield line["order_item_id"], line["product_sku"], line[
            "unit_price"
        ], price, as_of, price_diff


def live_purchase_totals(data):
    order_dates = {
        key: _day(m.values["order_date"])
        for key, m in data.latest("orders").items()
        if not m.is_delete
    }
    active_lines = (
        m
        for m in data.latest("order_items").values()
        if not m.is_delete and order_dates.get(m.parent[0])
    )
    for group_key, lines in group_by_key(
        active_lines, lambda m: (order_dates[m.parent[0]], m.parent[1])
    ).items():
        yield *group_key, len(lines), *(
            sum(m.values[name] or 0 for m in lines)
            for name in ("quantity", "total_price")
        )


def dispatch_matches(data):
    upserts = [
        m
        for m in data.valid("orders", "shipments")
        if not m.is_delete and m.parent and m.keys["order"]
    ]
    for order, changes in group_by_key(upserts, lambda m: m.keys["order"]).items():
        order_times = {
            m.values["order_date"] for m in changes if m.values.get("order_date")
        }
        dispatches = {
            (*m.parent, m.values["dispatched_date"])
            for m in changes
            if m.values.get("dispatched_date")
        }
        for ordered_at, (shipment, dispatched_at) in product(order_times, dispatches):
            if timedelta(0) <= dispatched_at - ordered_at <= timedelta(hours=72):
                yield order, ordered_at, shipment, dispatched_at, (
                    dispatched_at - ordered_at
                ) / timedelta(minutes=1)


def identity_groups(data):
    users = data.rows("shop_users")
    components = {user["user_id"]: {user["user_id"]} for user in users}
    user_id_by_contact = {}
    for user in users:
        email = (user["email"] or "").strip(" ").encode().lower()
        phone = re.sub("[^0-9]", "", user["phone"] or "")
        for contact in filter(None, (email, phone)):
            merged = (
                components[user["user_id"]]
                | components[user_id_by_contact.setdefault(contact, user["user_id"])]
            )
            components.update(dict.fromkeys(merged, merged))
    return [
        (user_id, min(component), len(component))
        for user_id, component in components.items()
    ]


def fastest_routes(data):
    scans = data.rows(
        "shipment_movements",
        "shipment_external_id",
        "location_code",
        "movement_datetime",
    )
    scans.sort(key=lambda scan: (scan["movement_datetime"], scan["movement_id"]))
    trips = [
        (
            a["location_code"],
            b["location_code"],
            (b["movement_datetime"] - a["movement_datetime"]) // timedelta(0, 1),
        )
        for shipment_scans in group_by_key(
            scans, lambda scan: scan["shipment_external_id"]
        ).values()
        for a, b in pairwise(shipment_scans)
    ]
    trips_by_edge = group_by_key(trips, lambda trip: trip[:2])
    edge_weights = {
        edge: sum(seconds for *_, seconds in edge_trips) // len(edge_trips)
        for edge, edge_trips in trips_by_edge.items()
    }
    outgoing_edges = group_by_key(edge_weights, lambda edge: edge[0])
    for origin in (
        row["warehouse_code"] for row in data.rows("warehouses", "warehouse_code")
    ):
        queue, shortest_paths = [(0, 0, origin)], {}
        while queue:
            cost, hops, node = heapq.heappop(queue)
            if node not in shortest_paths:
                shortest_paths[node] = cost, hops
                for edge in outgoing_edges.get(node, []):
                    heapq.heappush(
                        queue, (cost + edge_weights[edge], hops + 1, edge[1])
                    )
        yield from (
            (origin, node, *metrics)
            for node, metrics in shortest_paths.items()
            if node != origin
        )


EXPECTED = {
    "warehouse_end_to_end": Expected(control_totals),
    "purchase_mart_refresh": Expected(purchase_mart),
    "dq_purchase_mart_rules": Expected(purchase_rule_violations),
    "delivery_mart_backfill": Expected(delivery_mart),
    "delivery_mart_daily": Expected(
        lambda data: (row for row in delivery_mart(data) if row[0] == date(2025, 6, 16))
    ),
    "delivery_mart_stale_dates": Expected(stale_dates),
    "order_line_price_as_of": Expected(prices_as_of),
    "stream_purchase_totals": Expected(live_purchase_totals),
    "stream_order_dispatch_match": Expected(dispatch_matches),
    "customer_identity_groups": Expected(identity_groups),
    "logistics_fastest_routes": Expected(fastest_routes),
}
