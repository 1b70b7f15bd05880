"""Tests for field decoders on known values and for the message parser on fuzzed input."""

import json
from datetime import date, datetime
from decimal import Decimal
from random import Random

from tests.support.compare import parse_json_value
from tests.support.log_reading import Message
from tidevault.cdc.changes import classify_messages, select_table_rows
from tidevault.cdc.lake import lake_rows
from tidevault.cdc.messages import parse_changes
from tidevault.cdc.profiling import profile_decimal_encodings
from tidevault.functions.field_types import parse_type
from tidevault.model import shop_model
from tidevault.sources.tables import LOG_TABLE, SCHEMAS

DECODING_CASES = [
    ("date", "19000", date(2022, 1, 8)),
    ("date", "1700000000", date(2023, 11, 14)),
    ("date", "2023-02-29", None),
    ("timestamp", "1700000000", datetime(2023, 11, 14, 22, 13, 20)),
    ("timestamp", "1700000000123", datetime(2023, 11, 14, 22, 13, 20, 123000)),
    ("timestamp", "1700000000123456", datetime(2023, 11, 14, 22, 13, 20, 123456)),
    ("timestamp", "2025-03-09T02:30:00", datetime(2025, 3, 9, 2, 30)),
    ("timestamp", "253402300799999999", datetime.max),
    ("timestamp", "253402300800000000", None),
    ("timestamp_day", "1700000000123456", datetime(2023, 11, 14)),
    ("decimal(10,2)", '{"scale":2,"value":"Jw8="}', Decimal("99.99")),
    ("decimal(10,2)", '{"scale":2,"value":"/w=="}', Decimal("-0.01")),
    ("decimal(10,2)", "-12.345", Decimal("-12.35")),
    ("decimal(10,2)", "99999999.995", None),
    ("decimal(10,2)", '"12.50"', None),
    ("varchar(3)", "😀😀😀", "😀😀😀"),
    ("varchar(3)", "abc ", None),
    ("decimal(10,2)", "1e-2147483647", Decimal(0)),
    ("decimal(10,2)", "1e2147483647", None),
    ("int", "2147483648", None),
    ("int", "1e3", 1000),
    ("SMALLINT", "-32768", -32768),
    ("SMALLINT", "32768", None),
    ("DOUBLE PRECISION", "1.5e300", 1.5e300),
    ("DOUBLE PRECISION", "1e999", None),
    (
        "TIMESTAMPTZ",
        "2025-03-09T02:30:00.5+05:30",
        datetime(2025, 3, 8, 21, 0, 0, 500000),
    ),
    ("TIMESTAMPTZ", "2025-03-09T02:30:00Z", datetime(2025, 3, 9, 2, 30)),
    ("TIMESTAMPTZ", "2025-03-09T02:30:00+25:00", None),
    ("JSONB", '{"a": 1}', '{"a": 1}'),
    ("BYTEA", "AP8=", b"\x00\xff"),
    ("BYTEA", "AP8", None),
    ("inet", "2001:db8::192.0.2.1", "2001:db8::192.0.2.1"),
]
PRODUCTS_MODEL = shop_model().only("products")
# This change event and its corrupted variants are synthetic test data.
SAMPLE_CHANGE = {
    "before": None,
    "after": {
        "product_sku": "S-é",
        "currency": "XTS",
        "price": 12.345,
        "weight_grams": 70,
        "is_active": True,
    },
    "source": {"tags": [1, {"a": None}]},
    "op": "u",
}
FUZZ_FRAGMENTS = [
    b"",
    b" ",
    b"\t",
    b"\x00",
    b"\xff",
    *rb"""{ } [ ] " , : \ ' 0 - . e x null NaN ]} \u00 /**/""".split(),
]


def make_log_rows(values):
    return [
        (PRODUCTS_MODEL.topics[0], 0, offset, datetime(2025, 1, 1), None, value)
        for offset, value in enumerate(values)
    ]


def generate_corrupted_values(count):
    rng = Random(3)
    for _ in range(count):
        value = bytearray(
            json.dumps(
                rng.choice([SAMPLE_CHANGE, {"payload": SAMPLE_CHANGE}]),
                ensure_ascii=False,
            ).encode()
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(value) + 1)
            value[start : start + rng.choice([0, 0, 1, 1, 4])] = rng.choice(
                FUZZ_FRAGMENTS
            )
        yield bytes(value)


def test_decoders_return_expected_values(harsh_spark):
    decode_exprs = [
        parse_type(type_name).decode(f"'{raw}'") for type_name, raw, _ in DECODING_CASES
    ]
    assert list(harsh_spark.range(1).selectExpr(*decode_exprs).first()) == [
        value for *_, value in DECODING_CASES
    ]


def test_corrupted_message_parsing_matches_strict_json_parser(spark):
    log_rows = make_log_rows(generate_corrupted_values(30_000))
    expected = [Message(*row) for row in log_rows]
    messages_df = spark.createDataFrame(log_rows, SCHEMAS[LOG_TABLE])
    decoded_df = select_table_rows(
        classify_messages(messages_df, PRODUCTS_MODEL),
        PRODUCTS_MODEL.tables[0],
        "error",
        "has_payload",
        "is_valid",
    )
    for row in decoded_df.toArrow().to_pylist():
        message = expected[row["kafka_offset"]]
        actual_flags = bool(row["error"]), row["has_payload"], row["is_valid"]
        assert actual_flags == (
            message.is_broken,
            bool(message.payload),
            message.is_valid,
        ), message.value_bytes
        assert (
            not message.is_valid or row.items() >= message.values.items()
        ), message.value_bytes
    for offset, after_json in (
        lake_rows(messages_df).select("kafka_offset", "after_json").collect()
    ):
        assert parse_json_value(after_json) == expected[offset].payload.get(
            "after"
        ), expected[offset].value_bytes


def create_product_messages(spark, field_name, json_literals):
    values = [
        f'{{"op":"c","after":{{"product_sku":"S","{field_name}": {literal}}}}}'.encode()
        for literal in json_literals
    ]
    return spark.createDataFrame(make_log_rows(values), SCHEMAS[LOG_TABLE])


def test_decimals_preserve_precision_in_any_notation(spark):
    json_literals = [
        "1.00499999999999999999e0",
        "1.004" + "9" * 40,
        "1.2345678901234567891e19",
    ]
    messages_df = create_product_messages(spark, "price", json_literals)
    amounts = (
        profile_decimal_encodings(messages_df, PRODUCTS_MODEL)
        .orderBy("kafka_offset")
        .collect()
    )
    assert [row.amount for row in amounts] == [1, 1, 12345678901234567891]
    assert [
        row.price
        for row in select_table_rows(
            classify_messages(messages_df, PRODUCTS_MODEL), PRODUCTS_MODEL.tables[0]
        ).collect()
    ] == [1, 1, None]


def test_numbers_in_text_fields_preserve_notation(spark):
    expected_by_literal = {
        literal: literal
        for literal in ("12345678901234567890.123", "1e2", "-1.50", "1e999")
    }
    expected_by_literal |= {
        '{"z": 1.10, "a": ["2.50", 1E3]}': '{"z":1.10,"a":["2.50",1E3]}',
        '"[1.50]"': "[1.50]",
    }
    messages_df = create_product_messages(spark, "brand", expected_by_literal)
    decoded_df = select_table_rows(
        classify_messages(messages_df, PRODUCTS_MODEL), PRODUCTS_MODEL.tables[0]
    )
    assert [row.brand for row in decoded_df.collect()] == [
        *expected_by_literal.values()
    ]
    assert [
        row.image["brand"]
        for row in parse_changes(messages_df, PRODUCTS_MODEL.topics).collect()
    ] == [*expected_by_literal.values()]


def test_null_payload_is_detected_when_key_is_escaped(spark):
    value = rb'{"pay\u006coad":null,"op":"c","after":{"product_sku":"S"}}'
    messages_df = spark.createDataFrame(make_log_rows([value]), SCHEMAS[LOG_TABLE])
    assert classify_messages(messages_df, PRODUCTS_MODEL).first().reason == "no_payload"


def test_extreme_values_do_not_fail_jobs(spark):
    extreme_literals = [
        "1e999999999",
        "1e-999999999",
        "9" * 900,
        "[" * 900 + "]" * 900,
        f'"{"x" * 3_000_000}"',
    ]
    extreme_literals.append(json.dumps({"scale": -(10**17), "value": "AQ=="}))
    values = [
        f'{{"op":"c","after":{{"product_sku":"S","{field_name}":{literal}}}}}'.encode()
        for literal in extreme_literals
        for field_name in ("price", "is_active", "unlisted")
    ]
    messages_df = spark.createDataFrame(make_log_rows(values), SCHEMAS[LOG_TABLE])
    validity_flags = [
        row.is_valid
        for row in classify_messages(messages_df, PRODUCTS_MODEL)
        .select("is_valid")
        .collect()
    ]
    assert validity_flags == [
        False,
        False,
        True,
        True,
        False,
        True,
        *[False, False, True] * 4,
    ]
    assert lake_rows(messages_df).where("after_json IS NOT NULL").count() == len(values)
