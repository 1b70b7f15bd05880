"""Field types for CDC row images and the SQL expressions that decode them.

Decoders return null for invalid values and never raise, so one malformed message can't fail a batch.
They generate SQL strings instead of `Column` objects because a model needs thousands of expression nodes,
and building those through individual Python calls takes seconds.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from tidevault.functions.sql_text import let
from tidevault.functions.times import EPOCH_SQL, MIN_EPOCH_MICROS, MAX_EPOCH_MICROS

# Epoch values carry no unit, so it is inferred from their magnitude. These are the upper bounds for each unit.
MAX_DAYS = 200_000
MAX_SECONDS = 10**11
MAX_MILLIS = 10**14

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = (
    _ISO_DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?"
)
_ZONE_PATTERN = "Z|[-+](0[0-9]|1[0-7])(:[0-5][0-9])?"
_BASE64_PATTERN = "[A-Za-z0-9+/]*+={0,2}"
_UUID_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_EPOCH_PATTERN = "-?0*[0-9]{1,18}"
# Padded base64 of 1 to 16 bytes, where # is a placeholder for one base64 character.
_PACKED_BYTES_PATTERN = "(#{4}){0,4}(#{4}|#{3}=)|(#{4}){0,5}#{2}==".replace(
    "#", "[A-Za-z0-9+/]"
)
_PACKED_DECIMAL_PATTERN = (
    rf'\{{"scale":-?[0-9]{{1,18}},"value":"({_PACKED_BYTES_PATTERN})"\}}'
)


def _ip_address_pattern() -> str:
    """Build a regex that matches IPv4 and IPv6 addresses according to the RFC 3986 grammar."""
    octet = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
    ipv4 = f"{octet}([.]{octet}){{3}}"
    hextet = r"\p{XDigit}{1,4}"
    low_32_bits = f"({hextet}:{hextet}|{ipv4})"
    suffixes = [
        "",
        hextet,
        *(f"({hextet}:){{{count}}}{low_32_bits}" for count in range(6)),
    ]
    prefixes = [
        *(f"(({hextet}:){{0,{count}}}{hextet})?" for count in range(6, -1, -1)),
        "",
    ]
    compressed_ipv6 = [
        f"{prefix}::{suffix}" for prefix, suffix in zip(prefixes, suffixes, strict=True)
    ]
    return "|".join([ipv4, f"({hextet}:){{6}}{low_32_bits}", *compressed_ipv6])


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^({pattern})\z'"


def _as_decimal(number: str, sql_type: str) -> str:
    """Return SQL that casts a numeric string to a decimal.

    The magnitude is checked first because a plain cast would expand an extreme exponent to all its digits.
    """
    magnitude = f"abs(try_cast({number} AS DOUBLE))"
    return f"try_cast(IF({magnitude} < 1e-40, '0', IF({magnitude} < 1e39, {number}, NULL)) AS {sql_type})"


class FieldType(ABC):
    """Base class for a declared field type, stored as `sql_type` and uniquely identified by `label`.

    In every method, `raw` is a SQL expression for the field as a string: the unquoted content of a JSON string,
    or the JSON text of any other value. Types that distinguish `5` from `"5"` set `reads_json` to receive
    strings with their quotes.
    """

    label: str
    sql_type = "STRING"
    reads_json = False

    @abstractmethod
    def decode(self, raw: str) -> str:
        """Return SQL that decodes `raw` to this type."""

    def from_column(self, value: str, value_type: str) -> str:
        """Return SQL that converts a typed column directly, with the same result as decoding its JSON.

        The expression evaluates to null when the value has to go through `decode` instead.
        """
        return "NULL"


@dataclass(frozen=True)
class Text(FieldType):
    """A string of at most `max_length` code points. Non-string JSON values are read as their JSON text."""

    max_length: int | None = None

    @property
    def label(self) -> str:
        return "text" if self.max_length is None else f"varchar{self.max_length}"

    def decode(self, raw: str) -> str:
        return (
            raw
            if self.max_length is None
            else f"IF(char_length({raw}) <= {self.max_length}, {raw}, NULL)"
        )

    def from_column(self, value: str, value_type: str) -> str:
        return (
            f"IF(is_valid_utf8({value}), {self.decode(value)}, NULL)"
            if value_type == "string"
            else "NULL"
        )


@dataclass(frozen=True)
class FormattedText(FieldType):
    """A string validated against a regex and stored unchanged."""

    label: str
    pattern: str

    def decode(self, raw: str) -> str:
        return f"IF({_matches(raw, self.pattern)}, {raw}, NULL)"

    def from_column(self, value: str, value_type: str) -> str:
        return self.decode(value) if value_type == "string" else "NULL"


@dataclass(frozen=True)
class Integer(FieldType):
    """An integral JSON number within the range of `smallint`, `int` or `bigint`."""

    label: str
    reads_json = True

    @property
    def sql_type(self) -> str:
        return self.label.upper()

    def decode(self, raw: str) -> str:
        decimal_value = _as_decimal(raw, "DECIMAL(38, 19)")
        is_integral = f"{decimal_value} % 1 = 0 AND try_cast({raw} AS DOUBLE) % 1 = 0"
        from_float = (
            f"IF({is_integral}, try_cast({decimal_value} AS {self.sql_type}), NULL)"
        )
        return f"coalesce(try_cast({raw} AS {self.sql_type}), {from_float})"

    def from_column(self, value: str, value_type: str) -> str:
        return (
            f"try_cast({value} AS {self.sql_type})"
            if value_type in ("smallint", "int", "bigint")
            else "NULL"
        )


@dataclass(frozen=True)
class Double(FieldType):
    """A JSON number decoded to the nearest double. Non-finite results decode to null."""

    label = "double"
    sql_type = "DOUBLE"
    reads_json = True

    def decode(self, raw: str) -> str:
        return f"IF(abs(try_cast({raw} AS DOUBLE)) < double('inf'), try_cast({raw} AS DOUBLE), NULL)"


@dataclass(frozen=True)
class Bytes(FieldType):
    """Binary data encoded as a padded base64 string."""

    label = "binary"
    sql_type = "BINARY"

    def decode(self, raw: str) -> str:
        return f"IF(length({raw}) % 4 = 0 AND {_matches(raw, _BASE64_PATTERN)}, try_to_binary({raw}, 'base64'), NULL)"


@dataclass(frozen=True)
class Boolean(FieldType):
    """A JSON boolean."""

    label = "boolean"
    sql_type = "BOOLEAN"
    reads_json = True

    def decode(self, raw: str) -> str:
        return f"CASE {raw} WHEN 'true' THEN true WHEN 'false' THEN false END"

    def from_column(self, value: str, value_type: str) -> str:
        return value if value_type == "boolean" else "NULL"


@dataclass(frozen=True)
class Decimal(FieldType):
    """A JSON number or a packed decimal `{"scale": k, "value": v}`, where v is a base64 big-endian signed integer."""

    precision: int
    scale: int
    reads_json = True

    @property
    def label(self) -> str:
        return f"decimal{self.precision}_{self.scale}"

    @property
    def sql_type(self) -> str:
        return f"DECIMAL({self.precision}, {self.scale})"

    def decode(self, raw: str) -> str:
        unpacked = f"try_cast({self._unpack(raw)} AS {self.sql_type})"
        return (
            f"IF({self._is_packed(raw)}, {unpacked}, {_as_decimal(raw, self.sql_type)})"
        )

    def from_column(self, value: str, value_type: str) -> str:
        return (
            f"try_cast({value} AS {self.sql_type})"
            if value_type.startswith("decimal")
            else "NULL"
        )

    def encoding(self, raw: str) -> str:
        """Return SQL that classifies the value's encoding as number, packed or invalid."""
        return f"IF({raw} RLIKE '^[-0-9]', 'number', IF({self._is_packed(raw)}, 'packed', 'invalid'))"

    @staticmethod
    def _is_packed(raw: str) -> str:
        return f"startswith({raw}, '{{') AND {_matches(raw, _PACKED_DECIMAL_PATTERN)}"

    @staticmethod
    def _unpack(raw: str) -> str:
        """Return SQL that converts a packed decimal to scientific notation without losing precision.

        A 16-byte value can need 39 digits, one more than Spark's maximum decimal precision. The magnitude
        high * 2^64 + low is therefore written as its quotient and remainder by 10, using 2^64 = 10 * tens + units.
        """
        tens, units = divmod(2**64, 10)
        scale = f"greatest(least(CAST(regexp_extract({raw}, '-?[0-9]+', 0) AS BIGINT), 99), -99)"
        packed_bytes = f"unbase64(split_part({raw}, '\"', -2))"
        is_negative = "_hex >= '8'"
        magnitude = f"lpad(IF({is_negative}, translate(_hex, '0123456789ABCDEF', 'FEDCBA9876543210'), _hex), 32, '0')"
        high = f"CAST(conv(left({magnitude}, 16), 16, 10) AS DECIMAL(19, 0))"
        low = f"CAST(conv(substr({magnitude}, 17), 16, 10) AS DECIMAL(20, 0)) + IF({is_negative}, 1, 0)"
        text = f"""concat(IF({is_negative}, '-', ''), _high * {tens} + _rest DIV 10, _rest % 10,
                          'E', IF(_rest = 0, 0, -{scale}))"""
        return let(
            {
                "_hex": f"hex({packed_bytes})",
                "_high": high,
                "_rest": f"_high * {units} + {low}",
            },
            text,
        )


class _TemporalType(FieldType):
    """Base class for dates and timestamps encoded as an epoch value (number or numeric string) or an ISO string."""

    def decode(self, raw: str) -> str:
        return self._by_form(raw, self._from_count("_count"), self._from_text(raw))

    def from_column(self, value: str, value_type: str) -> str:
        return (
            f"IF(year({value}) BETWEEN 1 AND 9999, {value}, NULL)"
            if value_type == self.sql_type.lower()
            else "NULL"
        )

    def encoding(self, raw: str) -> str:
        """Return SQL that infers the encoding (days, seconds, millis, micros or iso) without validating the value."""
        return self._by_form(raw, self._unit("_count"), "'iso'")

    @staticmethod
    def _by_form(raw: str, if_epoch: str, if_iso: str) -> str:
        return f"IF({_matches(raw, _EPOCH_PATTERN)}, {let({'_count': f'CAST({raw} AS BIGINT)'}, if_epoch)}, {if_iso})"

    @abstractmethod
    def _unit(self, epoch: str) -> str:
        """Return SQL for the name of an epoch value's inferred unit."""

    @abstractmethod
    def _from_count(self, epoch: str) -> str:
        """Return SQL that converts an epoch value to this type."""

    @abstractmethod
    def _from_text(self, text: str) -> str:
        """Return SQL that parses an ISO 8601 string as this type."""


@dataclass(frozen=True)
class Timestamp(_TemporalType):
    """A UTC timestamp stored without a time zone, in the years 1 to 9999."""

    label = "timestamp"
    sql_type = "TIMESTAMP_NTZ"

    def _unit(self, epoch: str) -> str:
        return self._by_magnitude(epoch, "'seconds'", "'millis'", "'micros'")

    def _from_count(self, epoch: str) -> str:
        micros = f"{epoch} * {self._by_magnitude(epoch, '1000000', '1000', '1')}"
        in_range = f"{micros} >= {MIN_EPOCH_MICROS} AND {epoch} <= {MAX_EPOCH_MICROS}"
        return f"IF({in_range}, timestampadd(MICROSECOND, {micros}, {EPOCH_SQL}), NULL)"

    def _from_text(self, text: str) -> str:
        return f"IF({_matches(text, _ISO_TIMESTAMP_PATTERN)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"

    @staticmethod
    def _by_magnitude(epoch: str, seconds: str, millis: str, micros: str) -> str:
        return f"IF(abs({epoch}) > {MAX_MILLIS}, {micros}, IF(abs({epoch}) > {MAX_SECONDS}, {millis}, {seconds}))"


@dataclass(frozen=True)
class ZonedTimestamp(Timestamp):
    """A timestamp whose ISO string may end in `Z` or a UTC offset. Values are normalized to UTC."""

    label = "timestamptz"

    def _from_text(self, text: str) -> str:
        local_ts, zone = (
            rf"regexp_extract({text}, r'^(.{{19,26}}?)({_ZONE_PATTERN})\z', {group})"
            for group in (1, 2)
        )
        utc_ts = f"convert_timezone(nullif({zone}, ''), 'UTC', {super()._from_text(local_ts)})"
        return f"coalesce({super()._from_text(text)}, {utc_ts})"


@dataclass(frozen=True)
class Date(_TemporalType):
    """A date in the years 1 to 9999. Small epoch values are days; larger ones are timestamps truncated to a date."""

    label = "date"
    sql_type = "DATE"

    def _unit(self, epoch: str) -> str:
        return f"IF(abs({epoch}) <= {MAX_DAYS}, 'days', {Timestamp()._unit(epoch)})"

    def _from_count(self, epoch: str) -> str:
        timestamp_date = f"CAST({Timestamp()._from_count(epoch)} AS DATE)"
        return f"IF(abs({epoch}) <= {MAX_DAYS}, date_from_unix_date(CAST({epoch} AS INT)), {timestamp_date})"

    def _from_text(self, text: str) -> str:
        return (
            f"IF({_matches(text, _ISO_DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"
        )


@dataclass(frozen=True)
class TimestampDay(Date):
    """A timestamp whose epoch values are decoded as dates, truncating them to midnight.

    Loaders that infer types from column names treat every `*_date` field this way. Use this type to stay
    compatible with a satellite populated by such a loader.
    """

    label = "timestamp_day"
    sql_type = "TIMESTAMP_NTZ"

    def _from_count(self, epoch: str) -> str:
        return f"CAST({super()._from_count(epoch)} AS TIMESTAMP_NTZ)"

    def _from_text(self, text: str) -> str:
        return Timestamp()._from_text(text)


_SIMPLE_TYPES = {
    **dict.fromkeys(
        ["text", "string", "varchar", "charactervarying", "json", "jsonb"], Text()
    ),
    "uuid": FormattedText("uuid", _UUID_PATTERN),
    "inet": FormattedText("inet", _ip_address_pattern()),
    "smallint": Integer("smallint"),
    **dict.fromkeys(["int", "integer", "serial"], Integer("int")),
    **dict.fromkeys(["bigint", "bigserial"], Integer("bigint")),
    **dict.fromkeys(["double", "doubleprecision", "float", "real"], Double()),
    **dict.fromkeys(["decimal", "numeric"], Decimal(38, 6)),
    **dict.fromkeys(["boolean", "bool"], Boolean()),
    **dict.fromkeys(["binary", "bytea"], Bytes()),
    "date": Date(),
    **dict.fromkeys(
        ["timestamp", "timestamp_ntz", "timestampwithouttimezone"], Timestamp()
    ),
    **dict.fromkeys(["timestamptz", "timestampwithtimezone"], ZonedTimestamp()),
    "timestamp_day": TimestampDay(),
}


def parse_type(declared_type: str) -> FieldType:
    """The type for a declaration such as `uuid`, `VARCHAR(50)` or `decimal(10, 2)`."""
    name = declared_type.lower().replace(" ", "")
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    if match := re.fullmatch(
        r"(?:varchar|charactervarying|char|character)\((\d+)\)", name
    ):
        return Text(int(match[1]))
    if match := re.fullmatch(r"(?:decimal|numeric)\((\d+)(?:,(\d+))?\)", name):
        precision = int(match[1])
        scale = int(match[2] or 0)
        if max(scale, 1) <= precision <= 38:
            return Decimal(precision, scale)
    raise ValueError(f"unsupported field type {declared_type!r}")
