"""Generate a small edge-case dataset with nulls, ties, hot keys, duplicates and boundary values.

All data is synthetic, including the deliberately corrupted messages.
"""

from __future__ import annotations

import base64
import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.log_reading import EPOCH, TABLES, Table
from tidevault.sources.tables import SERIAL_IDS


def packed(unscaled: int, scale: int, num_bytes: int = 8) -> dict:
    return {
        "scale": scale,
        "value": base64.b64encode(unscaled.to_bytes(num_bytes, signed=True)).decode(),
    }


class RawJson(str):
    """JSON text that is inserted into a message verbatim."""


SAMPLE_TEXTS = [
    "a",
    "A",
    "a ",
    "",
    "|b|",
    "Ünï",
    "Склад 😀",
    'q"\\/\n\x01',
    "null",
    "\uffee",
    "x, y: z",
]
SAMPLE_CODES = ["C1", "c1", "", "Код-😀", 'C"2\\', "\uffee", "C3", "C4"]
SAMPLE_UUIDS = [
    f"{index:08x}-0000-4000-a000-00000000000{'aA'[index % 2]}" for index in range(30)
]
VALUES_BY_FIELD = {
    "status": ["new", "paid", "cancelled", "CANCELLED", "failed_delivery"],
    "movement_type": ["arrived", "arrived", "delivered", "returned", "departed"],
    "location_type": ["pickup_point", "pickup_point", "warehouse", "address"],
    "currency": ["XTS", "😀😀😀"],
    "email": [
        " A@example.test",
        "a@example.test ",
        "É@example.test",
        "é@example.test",
        " ",
        *"0123456789bcdefghijk",
    ],
    "phone": ["+1 (0)", "10", "n/a", "٣", *map(str, range(40))],
}
SCHEMA_DRIFT_FIELDS = ["sales_channel", "sales_channel", "Status", "payload"]
EDGE_CASE_VALUES = {
    "ts": [
        0,
        -1,
        10**11,
        10**11 + 1,
        10**14,
        10**14 + 1,
        -(10**11),
        10**18,
        2**70,
        -(2**63),
        "0012",
        "-5",
        "+5",
    ]
    + [
        "2025-06-16T24:00:00",
        "2025-02-30T00:00:00",
        "2025-06-16 10:00:00",
        "2025-06-16T10:00:00Z",
        "2025-06-16",
    ]
    + [
        "0000-01-01T00:00:00",
        "1500-03-01T00:00:00.5",
        "2025-06-16T23:59:60",
        "12\n",
        1.5,
        [1],
        200_000,
        "",
        True,
    ],
    "date": [
        200_000,
        200_001,
        -200_000,
        1750000000123,
        "-1",
        "2024-02-29",
        "2025-02-29",
        "2025-6-1",
        "0001-01-01",
    ]
    + ["2025-06-16T00:00:00", 10**19, False, {}],
    "money": [
        RawJson(text)
        for text in "12.345 -12.345 1e2 1.5E-1 99999999.994 99999999.995 -0.004 1e30 1e40".split()
    ]
    + [
        RawJson("0.00499999999999999999"),
        RawJson("123456789012345678901234567.895"),
        "12.50",
        True,
        [],
        {"scale": 2},
    ]
    + [
        packed(-1, 2, 1),
        packed(12345, 3),
        packed(5, -2),
        packed(-(2**127), 36, 16),
        packed(2**127 - 1, 10, 16),
    ]
    + [
        packed(1, 0, 17),
        packed(0, 0),
        packed(2**64, 15, 9),
        {"value": "AQ==", "scale": 1},
    ]
    + [
        {"scale": 2, "value": "AQ"},
        {"scale": 2, "value": ""},
        {"scale": "2", "value": "AQ=="},
    ],
    "int": [2**31 - 1, 2**31, -(2**31), "3", 1.5, True, [3]],
    "bool": ["true", 1, 0],
    "ip": [
        "::",
        "::ffff:192.0.2.1",
        "1:2:3:4:5:6:7::",
        "1::2::3",
        "192.0.2.256",
        "192.0.2.01",
        "192.0.2.1/24",
        5,
    ],
    "uuid": ["", "0" * 32, SAMPLE_UUIDS[0] + "\n", 7],
    "text": [
        5,
        True,
        1.5,
        {"z": [1, "é"], "a": None},
        [],
        "é" * 20,
        "😀" * 50,
        "x" * 51,
        "y" * 3000,
    ],
}
EDGE_CASE_ENVELOPES = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"[1]",
    b'"x"',
    b"{'op':'c'}",
    b'{"op":NaN}',
    b'{"op":"c"},{}',
]
EDGE_CASE_ENVELOPES += [
    b'{"payload":null,"op":"c","after":{"a":1}}',
    b'{"payload":{}}',
    b'{"payload":[1]}',
    b'{"x":1}',
]
EDGE_CASE_ENVELOPES += [
    b'{"op":"c","after":{}}',
    b'{"op":"c","after":[1],"before":"x"}',
    b'{"op":"d","after":{"a":1}}',
]
EDGE_CASE_ENVELOPES += [
    b'{"op":"d","before":{"order_id":3}}',
    b'{"op":"u","before":5,"after":{"a":null}}',
    b'{"a":01}',
]
EDGE_CASE_ENVELOPES += [
    b'{"after":{"a":tru,"b":1},"op":"c"}',
    b'{"op":"c",}',
    b'{"op":"c\t"}',
    b'{"payload":{"x":null}}',
]
EDGE_CASE_KEYS = [None, b"", b"{", b"\xff", b"7", b"null", b'{"id":1} x', b'{"id": 1}']


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def skewed(self, values: list) -> object:
        """Return the first value with probability 1/3, otherwise sample uniformly from all values."""
        return values[0] if self.chance(1 / 3) else self.random.choice(values)

    def moment(self) -> datetime:
        """Sample a timestamp, mostly from a coarse grid over a few days, to produce ties and exact boundary values."""
        day = datetime(2025, 6, 16) + timedelta(
            days=self.random.choice([0, 0, 0, -1, 1, 2, 3, 13, 15, -46, -90, -200])
        )
        hours = self.random.choice([0, 0, 3, 6, 23])
        micros = self.skewed([0, 0, 1, -1, 1500])
        return day + timedelta(hours=hours, microseconds=micros)

    def text(self, name: str) -> str:
        if name.endswith("external_id"):
            return self.skewed(SAMPLE_UUIDS)
        if name.endswith(("_code", "_sku")):
            return self.skewed(SAMPLE_CODES)
        return self.random.choice(
            VALUES_BY_FIELD.get(
                "status" if name.endswith("status") else name, SAMPLE_TEXTS
            )
        )

    def cell(self, column: pa.Field) -> object:
        if self.chance(0.12):
            return None
        if pa.types.is_temporal(column.type):
            return (
                self.moment()
                if pa.types.is_timestamp(column.type)
                else self.moment().date()
            )
        if pa.types.is_decimal(column.type):
            return Decimal(
                self.random.choice(["0", "-0.5", "0.05", "10", "33.33", "-89.99"])
            )
        if pa.types.is_integer(column.type):
            return self.random.choice([1, 2, 3, 0, -1])
        return (
            self.chance(0.5)
            if pa.types.is_boolean(column.type)
            else self.text(column.name)
        )

    def extract(self, schema: pa.Schema, id_column: str) -> list[dict]:
        has_business_key = schema.names[0] != id_column
        ids = self.random.sample(range(-5, 400), 40 if has_business_key else 250)
        rows = [
            {column.name: self.cell(column) for column in schema} | {id_column: row_id}
            for row_id in ids
        ]
        if has_business_key:
            keys = iter(
                SAMPLE_UUIDS[:-4]
                if schema.names[0].endswith("external_id")
                else SAMPLE_CODES[:-2]
            )
            rows = [row | {schema.names[0]: next(keys, None)} for row in rows]
        return rows

    def member(self, name: str, data_type: str) -> object:
        micros = (self.moment() - EPOCH) // timedelta(microseconds=1)
        samples = {
            "ts": [
                micros,
                micros // 1000,
                str(micros // 10**6),
                self.moment().isoformat(),
            ],
            "date": [20000, "20001", "2025-06-16", micros],
            "int": [1, 2, 0, -1],
            "bool": [True, False],
            "ip": ["192.0.2.1", "2001:DB8::1"],
            **dict.fromkeys(
                ["money", "latitude", "longitude"],
                [10, RawJson("10.00"), packed(1000, 2), RawJson("-0.5")],
            ),
        }
        return (
            None
            if self.chance(0.1)
            else (
                self.random.choice(samples[data_type])
                if data_type in samples
                else self.text(name)
            )
        )

    def images(self, table: Table) -> list[dict]:
        """Generate base row images, variants that mostly differ in one or two fields, and one per edge-case value."""
        images = [
            {
                name: self.member(name, data_type)
                for name, data_type in table.types.items()
            }
            for _ in range(40)
        ]
        for image in images:
            image["order_id"] = self.skewed([3, *range(30), None, "4", 2**40])
        for _ in range(70):
            mutated = dict(self.random.choice(images))
            for name in self.random.sample(
                sorted(table.types), self.random.choice([0, 1, 1, 2])
            ):
                mutated[name] = self.member(name, table.types[name])
            if self.chance(0.3):
                mutated[self.skewed(SCHEMA_DRIFT_FIELDS)] = self.skewed(
                    [None, *SAMPLE_TEXTS]
                )
            images.append(
                {
                    name: value
                    for name, value in mutated.items()
                    if value is not None or self.chance(0.8)
                }
            )
        field_by_type = {
            data_type: name
            for name, data_type in self.random.sample(
                sorted(table.types.items()), len(table.types)
            )
        }
        for data_type, name in field_by_type.items():
            values = EDGE_CASE_VALUES.get(
                "money" if data_type.endswith("itude") else data_type,
                EDGE_CASE_VALUES["text"],
            )
            images += [
                self.random.choice(images[:40]) | {name: value} for value in values
            ]
        return images

    def spell(self, value: object) -> str:
        """Serialize to JSON with randomized whitespace and escaping, shuffling the key order of outer objects."""
        if isinstance(value, dict) and "z" not in value:
            members = [
                f'"{name}"{self.skewed([":", " : "])}{self.spell(item)}'
                for name, item in value.items()
            ]
            return "{" + ",".join(self.random.sample(members, len(members))) + "}"
        return (
            value
            if isinstance(value, RawJson)
            else json.dumps(value, ensure_ascii=self.chance(0.5))
        )

    def envelope(self, image: dict) -> bytes:
        op = self.random.choice(["c", "u", "u", "r", "d", None, "D"])
        millis = [
            (self.moment() - EPOCH) // timedelta(milliseconds=1) for _ in range(4)
        ]
        source_ms, payload_ms = (
            self.random.choice([*millis, 0, None, -1500]) for _ in range(2)
        )
        before, after = (
            (image, None) if op == "d" else (self.skewed([None, image]), image)
        )
        source = self.skewed([{"ts_ms": source_ms}] * 3 + [None])
        payload = {
            "before": before,
            "after": after,
            "op": op,
            "ts_ms": payload_ms,
            "source": source,
        }
        data = self.spell(
            {"schema": None, "payload": payload} if self.chance(0.2) else payload
        ).encode()
        corrupted = [
            data[:-1],
            data + b"}",
            data + data,
            data.replace(b"op", b"o\xe2\x82"),
            b"\xef\xbb\xbf" + data,
        ]
        return (
            self.random.choice(corrupted)
            if self.chance(0.03)
            else data + self.skewed([b"", b" \n"])
        )

    def log(self) -> list[dict]:
        values_by_topic = {
            table.topic: [*map(self.envelope, self.images(table)), *EDGE_CASE_ENVELOPES]
            for table in TABLES
        }
        values_by_topic |= dict.fromkeys(
            ["other_service.public.users", "nodots"],
            values_by_topic[TABLES[0].topic][:5],
        )
        rows = []
        for topic, values in values_by_topic.items():
            for offset, value in zip(
                self.random.sample(range(len(values)), len(values)), values, strict=True
            ):
                key = (
                    self.random.choice(EDGE_CASE_KEYS)
                    if self.chance(0.05)
                    else b'{"id":%d}' % self.skewed(range(20))
                )
                position = {
                    "kafka_partition": offset % 2,
                    "kafka_offset": offset // 2 + (2**33 if offset > 99 else 0),
                }
                content = {
                    "kafka_ts": self.moment(),
                    "key_bytes": key,
                    "value_bytes": value,
                }
                rows.append({"topic": topic, **position, **content})
        rows += (
            self.random.choices(rows, k=len(rows) // 10)
            + self.random.sample(rows, 30) * 40
        )
        return self.random.sample(rows, len(rows))


def write_odd_tables(folder: Path, like: str, seed: int = 7) -> None:
    """Write all input tables with edge-case rows, using the schemas of the dataset at `like`."""
    generator = EdgeCaseGenerator(seed)
    schemas = {
        name: pq.read_schema(f"{like}/{name}.parquet")
        for name in ("cdc_messages", *SERIAL_IDS)
    }
    tables = {
        name: generator.extract(schemas[name], id_column)
        for name, id_column in SERIAL_IDS.items()
    }
    retained_users = [
        row | {"phone": ""} if generator.chance(0.5) else row
        for row in tables["shop_users"][5:]
    ]
    tables["shop_users_prev"] = [
        *retained_users,
        tables["shop_users"][0] | {"user_id": 1000},
    ]
    for name, rows in (tables | {"cdc_messages": generator.log()}).items():
        pq.write_table(
            pa.Table.from_pylist(rows, schemas[name]), folder / f"{name}.parquet"
        )


def write_empty_tables(folder: Path, like: str) -> None:
    """Write all input tables with no rows, using the schemas of the dataset at `like`."""
    for name in ("cdc_messages", *SERIAL_IDS):
        pq.write_table(
            pq.read_schema(f"{like}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
