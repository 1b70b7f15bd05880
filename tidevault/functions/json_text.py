"""Strict JSON parsing and the canonical JSON serialization used to compute hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    encode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from tidevault.functions.sql_text import let

# Tokenizes JSON into escape sequences, single characters outside printable ASCII, and runs of everything else.
_TOKEN_PATTERN = r"(?s)\\u\p{XDigit}{4}|\\.|[^ -~]|[ -\[\]-~]+"
# The _UP_TO_* patterns match from the end of the previous match to the next separator or number outside a string.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_SEPARATOR_PATTERN = rf'\G(?:{_STRING_PATTERN}|[^",:])*+[,:]'
_UP_TO_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"0-9-])*+)([0-9-][0-9.eE+-]*+)'
# Sentinels built from noncharacters, which Unicode reserves for internal use.
_NUMBER_START = "\ufdd0\ufdee\ufdd0"
_NUMBER_END = "\ufdd1\ufdef\ufdd1"
_STRICT_OPTIONS_SQL = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"


def is_json(text: str) -> str:
    """Return SQL that checks whether `text` is valid UTF-8 and exactly one strict JSON value.

    Spark's parsers ignore trailing content after the first value, so the input is parsed as `[text, checksum]`.
    The checksum, a hash of the input, is the second element only if the input was a single value.
    """
    wrapped = f"try_parse_json(concat('[', try_validate_utf8({text}), ',', xxhash64({text}), ']'))"
    return f"(try_variant_get({wrapped}, '$[1]', 'bigint') <=> xxhash64({text}))"


def parse_object(text: str, fields_ddl: str) -> str:
    """Return SQL that parses the fields in `fields_ddl` from a JSON object into a struct.

    The result is null unless `text` is an object that passes `is_json`. A field with a type mismatch is read as
    null. The parser reports mismatches and syntax errors alike, so only records it flags are parsed a second time.
    """
    schema = f"struct<items: array<struct<{fields_ddl}, _seal: bigint>>, fault: string>"
    wrapped = f"""concat('{{"items":[', try_validate_utf8({text}), ',{{"_seal":', string(xxhash64({text})), '}}]}}')"""
    is_valid = f"get(_json.items, 1)._seal = xxhash64({text}) AND (_json.fault IS NULL OR {is_json(text)})"
    return let(
        {"_json": f"from_json({wrapped}, '{schema}', {_STRICT_OPTIONS_SQL})"},
        f"IF({is_valid}, _json.items[0], NULL)",
    )


def extract_field_json(text: str, path: str, parsed_string: str) -> str:
    """Return SQL for the exact JSON of the field at a path like `$.a.b`; null if the field is missing or null.

    `parsed_string` is the field as parsed into a string by Spark. That is fast, but strips the quotes from strings
    and rounds long numbers, so it is used only if it appears verbatim in the input.
    """
    is_verbatim = f"""contains({text}, concat('{path.rpartition(".")[2]}":', _quick))"""
    exact_json = f"coalesce({_extract_via_variant(text, path)}, _quick)"
    return let(
        {"_quick": parsed_string},
        f"IF(_quick IS NULL OR {is_verbatim}, _quick, {exact_json})",
    )


def _extract_via_variant(text: str, path: str) -> str:
    """Return SQL that extracts a field by parsing the JSON as a VARIANT.

    Numbers are temporarily converted to sentinel-delimited strings to preserve their original formatting.
    """
    wrapped = f"""regexp_replace({text}, r'{_UP_TO_NUMBER_PATTERN}', concat('$1"', _mark, '$2', _mark, '"'))"""
    field_json = f"to_json(variant_get(try_parse_json({wrapped}), '{path}'))"
    unwrapped = (
        f"""replace(replace({field_json}, concat('"', _mark)), concat(_mark, '"'))"""
    )
    return let({"_mark": f"concat('#', hex(xxhash64({text})), '#')"}, unwrapped)


def extract_verbatim(text: str, path: str) -> str:
    """Return SQL that works like `get_json_object` but preserves number formatting.

    Numbers are temporarily converted to sentinel-delimited strings. `path` is a SQL expression.
    """
    wrapped = f"""regexp_replace({text}, r'{_UP_TO_NUMBER_PATTERN}', '$1"{_NUMBER_START}$2{_NUMBER_END}"')"""
    return f"""regexp_replace(get_json_object({wrapped}, {path}), '"?{_NUMBER_START}|{_NUMBER_END}"?', '')"""


def escape_non_ascii(json: Column) -> Column:
    """Escape every UTF-16 code unit outside printable ASCII in a JSON string as lowercase `\\uxxxx`."""

    def escape_token(token: Column) -> Column:
        utf16_hex = lower(F.hex(encode(token, "UTF-16BE")))
        return (
            when(token.startswith("\\u"), lower(token))
            .when(token.rlike("^[ -~]"), token)
            .otherwise(regexp_replace(utf16_hex, "....", r"\\u$0"))
        )

    escaped = array_join(
        transform(regexp_extract_all(json, lit(_TOKEN_PATTERN), 0), escape_token), ""
    )
    return when(json.rlike(r"^[ -\[\]-~]*+\z"), json).otherwise(escaped)


def add_separator_spaces(json: Column) -> Column:
    """Add one space after each comma and colon separator in a compact JSON string."""
    return regexp_replace(json, _UP_TO_SEPARATOR_PATTERN, "$0 ")
