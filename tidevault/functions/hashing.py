"""Hash keys and row fingerprints.

Hash keys are computed from business keys alone, so hubs, links and satellites load independently of each
other, and tables written here join with those of any vault that uses the same MD5-based keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    lit,
    md5,
    struct,
    substring,
    to_json,
    when,
)

from tidevault.functions.json_text import escape_non_ascii

# The backslash is the only character in this range that needs JSON escaping.
_ASCII_AFTER_QUOTE_PATTERN = r"^[#-~]*+\z"


def hash_key(column: Column) -> Column:
    """Return the first 8 bytes of the value's MD5 digest as a signed big-endian integer, or null for null input."""
    return conv(substring(md5(column.cast("string")), 1, 16), 16, -10).cast("bigint")


def hash_key_sql(expr: str) -> str:
    """Return the SQL equivalent of `hash_key`."""
    return f"CAST(conv(left(md5(CAST({expr} AS STRING)), 16), 16, -10) AS BIGINT)"


def link_key(keys_by_hub: Mapping[str, Column]) -> Column:
    """Return the hash key of `[{"h":hub,"v":key},...]`, with the hubs sorted by name."""
    hub_structs = [
        struct(lit(hub).alias("h"), keys_by_hub[hub].cast("string").alias("v"))
        for hub in sorted(keys_by_hub)
    ]
    values = [
        value
        for hub in sorted(keys_by_hub)
        for value in (lit(hub), keys_by_hub[hub].cast("string"))
    ]
    prefixes = [
        '[{"h":"',
        '","v":"',
        *['"},{"h":"', '","v":"'] * (len(hub_structs) - 1),
    ]
    json_parts = [
        part
        for prefix, value in zip(prefixes, values, strict=True)
        for part in (lit(prefix), value)
    ]
    is_json_safe = concat(*values).rlike(_ASCII_AFTER_QUOTE_PATTERN) & ~concat(
        *values
    ).contains("\\")
    unescaped_json = when(is_json_safe, concat(*json_parts, lit('"}]')))
    return hash_key(
        unescaped_json.otherwise(escape_non_ascii(to_json(array(*hub_structs))))
    )


def list_hash(values: Column) -> Column:
    """Return the hash key of an array's elements joined by `|`.

    Null elements are treated as empty strings, and leading empty strings are dropped.
    """

    def append_element(acc: Column, element: Column) -> Column:
        return concat(
            acc, when(acc == "", "").otherwise("|"), coalesce(element, lit(""))
        )

    return hash_key(aggregate(values, lit(""), append_element))


def concat_with_pipes(values: Sequence[Column]) -> Column:
    """Cast the values to strings and join them with `|`. Return null if any value is null."""
    parts = [part for value in values for part in (lit("|"), value.cast("string"))]
    return concat(*parts[1:])


def typed_hash(values: Sequence[Column]) -> Column:
    """Return the hash key of `concat_with_pipes(values)`.

    All rows containing a null get the same hash, so changes between such rows are not detected.
    """
    return hash_key(coalesce(concat_with_pipes(values), lit("")))


def content_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit fingerprint of typed values that distinguishes nulls in different columns."""
    return F.expr(
        "xxhash64({})".format(
            ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
        )
    )


def register_hash_functions(spark: SparkSession) -> None:
    """Register `hash_key(text)` and `list_hash(array)` as temporary SQL functions.

    Spark inlines both, so they have no UDF overhead.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION hash_key(text STRING) RETURNS BIGINT
        RETURN {hash_key_sql("text")}""")
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION list_hash(texts ARRAY<STRING>) RETURNS BIGINT
        RETURN hash_key(aggregate(
            texts, '', (joined, element) -> concat(joined, IF(joined = '', '', '|'), coalesce(element, ''))))"""
    )
