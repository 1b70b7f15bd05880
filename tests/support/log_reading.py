"""Pure-Python reference parser for individual CDC messages. Shares no code or data model with the library."""

from __future__ import annotations

import base64
import ipaddress
import json
import re
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

EPOCH = datetime(1970, 1, 1)
EXACT_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)

_STATUS_ATTRIBUTES = (
    "old_status:v50 new_status:v50 change_reason:v200 changed_at:ts changed_by:v100"
)
_ADDRESS_ATTRIBUTES = (
    "country:v100 region:v100 city:v100 street_address:v200 postal_code:v20"
)
_SITE_ATTRIBUTES = (
    f"{_ADDRESS_ATTRIBUTES} is_active:bool operating_hours:v100 contact_phone:v20"
)
DECIMAL_TYPES = {
    "money": (10, 2),
    "wide_money": (12, 2),
    "latitude": (10, 8),
    "longitude": (11, 8),
}
_BUSINESS_KEYS = {
    "user": ("user_external_id", "uuid"),
    "address": ("address_external_id", "uuid"),
    "order": ("order_external_id", "uuid"),
    "shipment": ("shipment_external_id", "uuid"),
    "product": ("product_sku", "v100"),
    "warehouse": ("warehouse_code", "v50"),
    "pickup_point": ("pickup_point_code", "v50"),
}
KEY_ALIASES = {
    ("orders", "address"): [
        "delivery_address_external_id",
        "destination_address_external_id",
    ],
    ("shipments", "warehouse"): ["origin_warehouse_code", "location_code"],
    ("shipments", "pickup_point"): ["destination_pickup_point_code", "location_code"],
}
ENTITIES = list(_BUSINESS_KEYS)
LINKS = {
    ("user", "address"): "user_addresses",
    ("order", "user"): "orders",
    ("order", "address"): "orders",
    ("order", "product"): "order_items",
    ("shipment", "order"): "shipments",
    ("shipment", "warehouse"): "shipments",
    ("shipment", "pickup_point"): "shipments",
}


class Table:
    def __init__(self, path: str, entities: str, satellite: str, attributes: str):
        service, self.name = path.split(".")
        self.topic = f"{service}_service.public.{self.name}"
        self.satellite = f"sat_{satellite}"
        self.key_names = {
            e: [_BUSINESS_KEYS[e][0], *KEY_ALIASES.get((self.name, e), [])]
            for e in entities.split()
        }
        self.attributes = dict(pair.split(":") for pair in attributes.split())
        self.types = {
            name: _BUSINESS_KEYS[e][1]
            for e, names in self.key_names.items()
            for name in names
        } | self.attributes


TABLES = [
    Table(
        "user.users",
        "user",
        "user_details",
        "email:v255 first_name:v100 last_name:v100 phone:v20 date_of_birth:date registration_date:ts status:v50",
    ),
    Table(
        "user.user_status_history",
        "user",
        "user_status_history",
        f"{_STATUS_ATTRIBUTES} session_id:v100 ip_address:ip user_agent:text",
    ),
    Table(
        "user.user_addresses",
        "address user",
        "address_details",
        f"address_type:v50 {_ADDRESS_ATTRIBUTES} apartment:v50 is_default:bool",
    ),
    Table(
        "order.products",
        "product",
        "product_details",
        """product_name:v200 category:v100 brand:v100 price:money currency:v3 weight_grams:int is_active:bool
           dimensions_length_cm:money dimensions_width_cm:money dimensions_height_cm:money""",
    ),
    Table(
        "order.orders",
        "order user address",
        "order_details",
        """order_number:v50 order_date:ts status:v50 subtotal:money tax_amount:money shipping_cost:money
           discount_amount:money total_amount:money currency:v3 delivery_type:v50 expected_delivery_date:date
           actual_delivery_date:date payment_method:v50 payment_status:v50""",
    ),
    Table(
        "order.order_status_history",
        "order",
        "order_status_history",
        f"{_STATUS_ATTRIBUTES} session_id:v100 ip_address:ip notes:text",
    ),
    Table(
        "order.order_items",
        "order product",
        "order_item_details",
        """quantity:int unit_price:money total_price:money product_name_snapshot:v200
           product_category_snapshot:v100 product_brand_snapshot:v100""",
    ),
    Table(
        "logistics.warehouses",
        "warehouse",
        "warehouse_details",
        f"warehouse_name:v200 warehouse_type:v50 {_SITE_ATTRIBUTES} max_capacity_cubic_meters:money manager_name:v100",
    ),
    Table(
        "logistics.pickup_points",
        "pickup_point",
        "pickup_point_details",
        f"pickup_point_name:v200 pickup_point_type:v50 {_SITE_ATTRIBUTES} max_capacity_packages:int partner_name:v100",
    ),
    Table(
        "logistics.shipments",
        "shipment order warehouse pickup_point",
        "shipment_details",
        """tracking_number:v100 status:v50 weight_grams:int volume_cubic_cm:int package_count:int created_date:ts
           dispatched_date:ts estimated_delivery_date:ts actual_delivery_date:ts delivery_notes:text
           recipient_name:v200 delivery_signature:v100""",
    ),
    Table(
        "logistics.shipment_movements",
        "shipment",
        "shipment_movements",
        """movement_type:v50 location_type:v50 location_code:v50 movement_datetime:ts operator_name:v100 notes:text
           latitude:latitude longitude:longitude""",
    ),
    Table(
        "logistics.shipment_status_history",
        "shipment",
        "shipment_status_history",
        f"{_STATUS_ATTRIBUTES} location_type:v50 location_code:v50 notes:text customer_notified:bool",
    ),
]
TABLES_BY_TOPIC = {table.topic: table for table in TABLES}


class JsonFloat(Decimal):
    """A JSON number with a decimal point or exponent that preserves its original literal."""

    def __init__(self, literal: str):
        self.spelling = literal


def json_text(value: object) -> str:
    """Serialize a value to compact JSON, preserving the original numeric literals."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(name)}:{json_text(member)}"
                for name, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    return (
        value.spelling
        if isinstance(value, JsonFloat)
        else json.dumps(value, ensure_ascii=False)
    )


def decode_time(value: object, data_type: str) -> tuple[str, datetime | None]:
    """Return the detected encoding and decoded value of a `ts` or `date`. Dates are returned as midnight datetimes."""
    try:
        if type(value) is int or (
            isinstance(value, str) and re.fullmatch("-?[0-9]+", value)
        ):
            epoch_offset = int(value)
            if data_type == "date" and abs(epoch_offset) <= 200_000:
                return "days", EPOCH + timedelta(days=epoch_offset)
            unit = (
                "micros"
                if abs(epoch_offset) > 10**14
                else "millis" if abs(epoch_offset) > 10**11 else "seconds"
            )
            ts = EPOCH + timedelta(
                microseconds=epoch_offset
                * {"micros": 1, "millis": 1000, "seconds": 10**6}[unit]
            )
            return unit, (
                ts if data_type == "ts" else datetime(ts.year, ts.month, ts.day)
            )
        pattern = r"\d{4}-\d\d-\d\d" + (
            r"T\d\d:\d\d:\d\d(\.\d{1,6})?" if data_type == "ts" else ""
        )
        if isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII):
            return "iso", datetime.fromisoformat(value)
    except (OverflowError, ValueError):
        return "invalid", None
    return "invalid", None


def decode_decimal(value: object, scale: int) -> tuple[str, Decimal | None]:
    """Return the detected encoding of a decimal and its value rounded to `scale` places."""
    quantum = Decimal(1).scaleb(-scale)
    if type(value) in (int, JsonFloat):
        return "number", Decimal(value).quantize(quantum, context=EXACT_CONTEXT)
    if (
        isinstance(value, dict)
        and type(value.get("scale")) is int
        and isinstance(value.get("value"), str)
    ):
        try:
            unscaled_bytes = base64.b64decode(value["value"], validate=True)
        except ValueError:
            return "invalid", None
        if 1 <= len(unscaled_bytes) <= 16:
            unrounded = Decimal(int.from_bytes(unscaled_bytes, signed=True)).scaleb(
                -value["scale"], EXACT_CONTEXT
            )
            return "packed", unrounded.quantize(quantum, context=EXACT_CONTEXT)
    return "invalid", None


def decode(value: object, data_type: str) -> object:
    """Cast a non-null JSON value to `data_type`, returning None if it is invalid or out of range."""
    if data_type in ("ts", "date"):
        ts = decode_time(value, data_type)[1]
        return ts.date() if ts and data_type == "date" else ts
    if data_type in DECIMAL_TYPES:
        precision, scale = DECIMAL_TYPES[data_type]
        amount = decode_decimal(value, scale)[1]
        return (
            amount
            if amount is not None and amount.copy_abs() < 10 ** (precision - scale)
            else None
        )
    if data_type == "int":
        is_integral = type(value) in (int, JsonFloat) and value == int(value)
        return int(value) if is_integral and -(2**31) <= value < 2**31 else None
    if data_type == "bool":
        return value if isinstance(value, bool) else None
    text = value if isinstance(value, str) else json_text(value)
    if data_type == "uuid":
        return (
            text
            if re.fullmatch(
                "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", text, re.I | re.ASCII
            )
            else None
        )
    if data_type == "ip":
        try:
            return ipaddress.ip_address(text) and text
        except ValueError:
            return None
    return text if data_type == "text" or len(text) <= int(data_type[1:]) else None


INVALID_JSON = object()


def parse_json(data: bytes) -> object:
    """Parse bytes as strict JSON, returning `INVALID_JSON` on failure."""
    try:
        return json.loads(data.decode(), parse_float=JsonFloat, parse_constant=int)
    except ValueError:
        return INVALID_JSON


def _dict_or_empty(value: object) -> dict:
    return value if isinstance(value, dict) else {}


@dataclass(eq=False)
class Message:
    """A CDC message and its decoded fields. A missing payload or row image defaults to an empty dict."""

    topic: str
    kafka_partition: int
    kafka_offset: int
    kafka_ts: datetime
    key_bytes: bytes | None
    value_bytes: bytes | None
    is_lenient: bool = False
    keys: dict = field(default_factory=dict)
    key_sources: dict = field(default_factory=dict)
    values: dict = field(default_factory=dict)
    bad_fields: list = field(default_factory=list)

    def __post_init__(self) -> None:
        self.id = (self.topic, self.kafka_partition, self.kafka_offset)
        self.service = self.topic.split(".")[0]
        self.table = TABLES_BY_TOPIC.get(self.topic)
        value = parse_json(self.value_bytes) if self.value_bytes else {}
        self.is_broken = not isinstance(value, dict) or bool(
            self.key_bytes and parse_json(self.key_bytes) is INVALID_JSON
        )
        self.sent_payload = _dict_or_empty(_dict_or_empty(value).get("payload", value))
        self.payload = {} if self.is_broken else self.sent_payload
        self.op = self.payload.get("op")
        self.is_delete = self.op == "d"
        self.event_ms = _dict_or_empty(self.payload.get("source")).get(
            "ts_ms"
        ) or self.payload.get("ts_ms")
        self.time = (
            self.kafka_ts
            if self.event_ms is None
            else EPOCH + timedelta(milliseconds=self.event_ms)
        )
        self.image = (
            _dict_or_empty(self.payload.get("before" if self.is_delete else "after"))
            if self.table
            else {}
        )
        self.parent = None
        if self.image:
            self._decode()
        self.is_valid = bool(self.image) and not self.bad_fields

    def _decode(self) -> None:
        for entity, names in self.table.key_names.items():
            self.key_sources[entity] = next(
                (name for name in names if self.image.get(name) is not None), None
            )
            self.keys[entity] = self._read(self.key_sources[entity])
        self.values = {name: self._read(name) for name in self.table.attributes}
        parent_key = tuple(self.keys.values())[
            : 2 if self.table.name == "order_items" else 1
        ]
        self.parent = None if None in parent_key else parent_key

    def _read(self, name: str | None) -> object:
        if self.image.get(name) is None:
            return None
        data_type = self.table.types[name]
        if self.is_lenient and name in self.table.attributes:
            data_type = re.sub(r"^(v\d+|ip)$", "text", data_type).replace(
                "money", "wide_money"
            )
        value = decode(self.image[name], data_type)
        if value is None:
            self.bad_fields = sorted({*self.bad_fields, name})
        return value

    def pick(self, names: str) -> tuple:
        """Return the decoded values for a space-separated list of attribute names."""
        return tuple(self.values[name] for name in names.split())

    @property
    def content(self) -> tuple:
        return (self.is_delete, *self.values.values())
