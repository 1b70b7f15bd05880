"""Brute-force reference implementations of the CDC jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import pairwise
from tests.support.dataset import group_by_key
from tests.support.log_reading import (
    TABLES_BY_TOPIC,
    DECIMAL_TYPES,
    EPOCH,
    KEY_ALIASES,
    decode_decimal,
    decode_time,
)

EXTRACTED_AT = datetime(2025, 7, 1)


def millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def expected_routed_changes(data):
    for m in data.valid():
        non_null_count = sum(value is not None for value in m.values.values())
        yield *m.id, m.table.name, m.op, m.is_delete, m.time, next(
            iter(m.keys.values())
        ), non_null_count


def expected_quarantine(data):
    for m in data.all_messages:
        reasons = {
            "unknown_topic": not m.table,
            "broken": m.is_broken,
            "tombstone": m.value_bytes is None,
            "no_payload": not m.payload,
            "no_image": not m.image,
            "invalid_field": m.bad_fields,
            "no_parent": not m.parent,
        }
        if reason := next((name for name, applies in reasons.items() if applies), None):
            yield *m.id, m.kafka_ts, reason, m.bad_fields or None, m.key_bytes, m.value_bytes


def offset_progress(data):
    for partition, rows in group_by_key(
        data.rows("cdc_messages"), lambda r: (r["topic"], r["kafka_partition"])
    ).items():
        offsets = [row["kafka_offset"] for row in rows]
        if partition[0] in TABLES_BY_TOPIC:
            yield *partition, min(offsets), max(offsets) + 1, max(
                row["kafka_ts"] for row in rows
            ), len(rows)


def expected_offset_gaps(data):
    for prev, curr in pairwise(sorted(data.all_messages, key=lambda m: m.id)):
        gap = range(prev.kafka_offset + 1, curr.kafka_offset)
        if prev.id[:2] == curr.id[:2] and gap:
            yield *prev.id[:2], gap[0], gap[-1], len(gap), prev.kafka_ts, curr.kafka_ts


def _non_null_attributes(data, field_types):
    for m in data.messages:
        for name, field_type in m.table.attributes.items():
            if field_type in field_types and m.image.get(name) is not None:
                yield m, name, field_type


def expected_decoded_times(data):
    for m, name, field_type in _non_null_attributes(data, ("ts", "date")):
        rule, decoded = decode_time(m.image[name], field_type)
        decoded_by_name = (
            decode_time(m.image[name], "date")[1]
            if name.endswith("_date") and decoded and rule != "iso"
            else decoded
        )
        yield *m.id, name, rule, decoded, decoded_by_name


def expected_decoded_decimals(data):
    for m, name, field_type in _non_null_attributes(data, DECIMAL_TYPES):
        encoding, amount = decode_decimal(m.image[name], DECIMAL_TYPES[field_type][1])
        output_amount = (
            amount if amount is not None and amount.copy_abs() < 10**30 else None
        )
        yield *m.id, name, encoding, output_amount, name not in m.bad_fields


def expected_resolved_keys(data):
    for table, entity in KEY_ALIASES:
        for m in data.valid(table):
            business_key = next(iter(m.keys.values()))
            foreign_key = m.keys[entity]
            yield *m.id, entity, business_key, m.key_sources[
                entity
            ], foreign_key, None not in (business_key, foreign_key)


def expected_schema_drift(data):
    for table, changes in group_by_key(
        (m for m in data.messages if m.image), lambda m: m.table
    ).items():
        for name in {name for m in changes for name in m.image}:
            with_field = [m for m in changes if name in m.image]
            counts = (
                len(with_field),
                sum(m.image[name] is not None for m in with_field),
                len(changes) - len(with_field),
            )
            yield table.name, name, *counts, with_field[0].kafka_ts, with_field[
                -1
            ].kafka_ts, name in table.types


def late_changes(data):
    watermarks = {}
    for m in data.messages:
        if m.image and m.event_ms is not None and m.key_bytes:
            watermark = watermarks[m.topic, m.key_bytes] = max(
                m.event_ms, watermarks.get((m.topic, m.key_bytes), m.event_ms)
            )
            if m.event_ms < watermark:
                yield *m.id, m.key_bytes.decode(), m.event_ms, watermark, watermark - m.event_ms


def expected_changed_fields(data):
    for (user,), changes in data.histories("users").items():
        for old, new in pairwise(m for m in changes if not m.is_delete):
            for name in ("email", "first_name", "last_name", "phone", "status"):
                if old.values[name] != new.values[name]:
                    yield *new.id, name, user, old.values[name], new.values[
                        name
                    ], new.kafka_ts


def _encode_row(row):
    def encode(value):
        if isinstance(value, datetime):
            return (value - EPOCH) // timedelta(microseconds=1)
        return (value - EPOCH.date()).days if isinstance(value, date) else value

    return row and {name: encode(value) for name, value in row.items()}


def expected_user_changelog(data):
    before, after = (
        {row["user_id"]: row for row in data.rows(name)}
        for name in ("shop_users_prev", "shop_users")
    )
    for user_id in before.keys() | after.keys():
        old, new = before.get(user_id), after.get(user_id)
        if old != new:
            op = "u" if old and new else "c" if new else "d"
            changed_columns = (
                [name for name in new if old[name] != new[name]] if op == "u" else None
            )
            envelope = {"op": op, "before": _encode_row(old), "after": _encode_row(new)}
            yield user_id, op, (new or old)[
                "user_external_id"
            ], changed_columns, envelope


def expected_order_snapshot(data):
    ts_field = {"ts_ms": 1751328000000}
    for offset, row in enumerate(
        sorted(data.rows("shop_orders"), key=lambda row: row["order_id"])
    ):
        envelope = {
            "op": "r",
            "before": None,
            "after": _encode_row(row),
            "source": ts_field,
            **ts_field,
        }
        yield "order_service.public.orders", 0, offset, row[
            "order_id"
        ], f'{{"order_id":{row["order_id"]}}}', envelope


def expected_merged_orders(data):
    output_columns = "order_external_id user_external_id order_date status payment_status total_amount actual_delivery_date"
    extract = {
        row["order_id"]: (*(row[name] for name in output_columns.split()), "kept")
        for row in data.rows("shop_orders")
    }
    merged = dict(extract)
    for m in data.valid("orders"):
        if (
            m.kafka_ts >= EXTRACTED_AT
            and type(order_id := m.image.get("order_id")) is int
        ):
            values = ((m.image | m.values).get(name) for name in output_columns.split())
            merged[order_id] = (
                None
                if m.is_delete
                else (*values, "updated" if order_id in extract else "inserted")
            )
    return [(order_id, *row) for order_id, row in merged.items() if row]


def compacted_log(data):
    for *superseded, m in group_by_key(
        (m for m in data.messages if m.key_bytes), lambda m: (m.topic, m.key_bytes)
    ).values():
        if m.value_bytes is not None:
            yield *m.id, m.kafka_ts, m.key_bytes, m.value_bytes, len(superseded)


def expected_lake_messages(data):
    return [m for m in data.messages if m.value_bytes is not None]


def lake_rows(data):
    for m in expected_lake_messages(data):
        payload = m.sent_payload
        source_ms = (payload.get("source") or {}).get("ts_ms")
        event_ms = payload.get("ts_ms") if source_ms is None else source_ms
        event_time = (
            m.kafka_ts
            if event_ms is None
            else EPOCH + timedelta(seconds=event_ms // 1000)
        )
        key = None if m.key_bytes is None else m.key_bytes.decode(errors="replace")
        raw_fields = (
            key,
            payload.get("before"),
            payload.get("after"),
            m.value_bytes.decode(errors="replace"),
        )
        yield *m.id, m.kafka_ts, event_ms, event_time, payload.get(
            "op"
        ), m.service, m.table.name, *raw_fields, True


def expected_daily_activity(data):
    for group_key, messages in group_by_key(
        expected_lake_messages(data),
        lambda m: (m.kafka_ts.date(), m.service, m.table.name),
    ).items():
        op_counts = [sum(m.op == op for m in messages) for op in "cudr"]
        max_lag_ms = max(
            (
                millis(m.kafka_ts) - m.event_ms
                for m in messages
                if m.event_ms is not None
            ),
            default=None,
        )
        yield *group_key, *op_counts, len(messages) - sum(op_counts), len(
            {m.key_bytes for m in messages} - {None}
        ), max_lag_ms


def topic_throughput(data):
    hourly_windows = group_by_key(
        data.messages,
        lambda m: (m.topic, m.time.replace(minute=0, second=0, microsecond=0)),
    )
    for group_key, messages in hourly_windows.items():
        lags = [millis(m.kafka_ts) - millis(m.time) for m in messages]
        counts = (
            len(messages),
            sum(bool(m.image) for m in messages),
            sum(m.is_broken for m in messages),
        )
        yield *group_key, *counts, sum(lag > 60_000 for lag in lags), max(lags)


def expected_stage_counts(data):
    def compute_counts(messages):
        end_offset_sum = sum(
            max(m.kafka_offset for m in partition) + 1
            for partition in group_by_key(
                messages, lambda m: m.kafka_partition
            ).values()
        )
        return (
            end_offset_sum,
            len(messages),
            sum(m.value_bytes is not None for m in messages),
        )

    progress = list(offset_progress(data))
    for topic in TABLES_BY_TOPIC:
        messages, partitions = [m for m in data.messages if m.topic == topic], [
            p for p in progress if p[0] == topic
        ]
        end_offset_sum, staged_count, lake_count = current_counts = compute_counts(
            messages
        )
        deltas = (
            a - b
            for a, b in zip(
                current_counts,
                compute_counts([m for m in messages if m.kafka_ts < EXTRACTED_AT]),
                strict=True,
            )
        )
        missing_count = end_offset_sum - sum(p[2] for p in partitions) - staged_count
        yield topic, sum(
            p[-1] for p in partitions
        ), staged_count, lake_count, end_offset_sum, missing_count, *deltas


def expected_shipment_findings(data):
    states = {
        m.parent[0]: m
        for m in data.valid("shipments")
        if m.parent and m.kafka_ts < EXTRACTED_AT
    }
    extract = {
        row["shipment_external_id"]: row
        for row in data.rows("shipments", "shipment_external_id")
    }
    for key in states.keys() | extract.keys():
        state, row = states.get(key), extract.get(key)
        if not state:
            finding = (
                row["updated_at"]
                and row["updated_at"] >= datetime(2025, 5, 1)
                and "missing_in_log"
            )
        elif not row:
            finding = not state.is_delete and "missing_in_extract"
        elif state.is_delete:
            finding = "deleted_in_log"
        else:
            cdc_values = (*state.pick("status package_count"), state.keys["warehouse"])
            finding = (
                cdc_values
                != (row["status"], row["package_count"], row["origin_warehouse_code"])
                and "different"
            )
        if finding:
            yield key, finding, row and row["status"], state and state.values["status"]
