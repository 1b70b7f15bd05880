"""Computes `hash_diff` from undecoded values, for compatibility with satellites written by row-by-row loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidevault.cdc.messages import parse_image_sql
from tidevault.functions.hashing import hash_key
from tidevault.functions.json_text import escape_non_ascii, add_separator_spaces
from tidevault.functions.sql_text import let, string_literal_list
from tidevault.model import Model, Satellite
from tidevault.operators.rows import with_columns_evaluated_once


def raw_hash_column(satellite: Satellite) -> str:
    """Return the name of the column that holds a `raw_hash` satellite's hash in classified changes."""
    return f"{satellite.name}_raw_hash"


def with_raw_hash(changes: DataFrame, model: Model, satellite: Satellite) -> DataFrame:
    """Add `raw_hash_column`, a hash of the undecoded attributes (which `changes` must retain) and the delete flag.

    The values are serialized as an ASCII JSON array, with a space after each separator, and passed to `hash_key`.
    """

    def json_element_sql(name: str) -> str:
        # Only the variant preserves string quotes, and only the text preserves the order of nested fields.
        json_sql = f"to_json(_json.`{name}`)"
        return f"IF(startswith({json_sql}, '\"'), {json_sql}, coalesce(string(image.`{name}`), 'null'))"

    field_names = [field.member for field in satellite.attributes]
    variants_sql = parse_image_sql(
        f"struct<{', '.join(f'`{name}`: variant' for name in field_names)}>"
    )
    array_sql = f"concat('[', concat_ws(',', {', '.join(map(json_element_sql, field_names))}, CAST(is_deleted AS STRING)), ']')"
    is_source_topic = f"topic IN ({string_literal_list(table.topic for table in model.feeds(satellite))})"
    serialized = with_columns_evaluated_once(
        changes,
        {
            "_array": f"IF({is_source_topic}, {let({'_json': variants_sql}, array_sql)}, NULL)"
        },
    )
    raw_hash = hash_key(add_separator_spaces(escape_non_ascii(col("_array"))))
    return serialized.withColumn(raw_hash_column(satellite), raw_hash).drop("_array")
