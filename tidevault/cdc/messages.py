"""Parsing and deduplication of Kafka messages that contain CDC envelopes.

A message is identified by its topic, partition and offset; a redelivery is an exact duplicate. Its value is
the JSON envelope `{before, after, source: {ts_ms}, op, ts_ms}`, optionally wrapped as `{schema, payload}`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, get, lit, split

from tidevault.functions.json_text import (
    extract_verbatim,
    is_json,
    extract_field_json,
    parse_object,
)
from tidevault.functions.sql_text import let, struct_sql
from tidevault.functions.times import day_of, from_epoch_millis, instant
from tidevault.operators.rows import with_columns_evaluated_once
from tidevault.storage.scratch import materialize

MESSAGE_ID_COLUMNS = ("topic", "kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_ts", *MESSAGE_ID_COLUMNS)
SERVICE_SQL = "substring_index(topic, '.', 1)"
# Holds every field of a row image: strings are unquoted, and all other values are compact JSON text.
UNTYPED_IMAGE_SCHEMA = "map<string, string>"
MAX_BROADCAST_IDS = 200_000

# Nearly every key looks like {"some_id":123}, which a regex validates much faster than a JSON parser.
_SERIAL_KEY_PATTERN = r'^\{"\w+": ?[1-9][0-9]{0,17}\}\z'
# Matches the start of an object, array or floating-point number that the parser has re-serialized.
_REFORMATTED_VALUE_PATTERN = r'^([{\[]|-?[0-9]++\.|"-?Infinity)'
_IMAGE_FIELDS = ("before", "after")
_KEY_TEXT_SQL = "CAST(key_bytes AS STRING)"
_VALUE_TEXT_SQL = "CAST(value_bytes AS STRING)"


def service_name() -> Column:
    """Return the first dot-separated segment of the topic."""
    return expr(SERVICE_SQL)


def table_name() -> Column:
    """Return the third dot-separated segment of the topic, or null if there is none."""
    return get(split("topic", r"\."), 2)


def in_topics(topics: Sequence[str]) -> Column:
    """Return a predicate that matches rows from any of the given topics."""
    return col("topic").isin(list(topics))


def event_time() -> Column:
    """Return the time of the change at the source, falling back to the message's arrival time."""
    return coalesce(from_epoch_millis("event_ts_ms"), col("kafka_ts"))


def payload_json() -> str:
    """Build SQL that returns a parsed message's payload as JSON text."""
    unwrapped_sql = extract_field_json(
        _VALUE_TEXT_SQL, "$.payload", _extract_payload_sql("")
    )
    return f"CASE WHEN NOT has_payload THEN NULL WHEN is_wrapped THEN {unwrapped_sql} ELSE {_VALUE_TEXT_SQL} END"


def before_after_json_sql() -> str:
    """Build a `read_image` expression for string images that returns a struct of `before` and `after` as JSON text."""

    def image_json_sql(field: str) -> str:
        bare_sql, wrapped_sql = (
            extract_field_json(_VALUE_TEXT_SQL, f"{root}.{field}", f"_payload.{field}")
            for root in ("$", "$.payload")
        )
        return f"IF(is_wrapped, {wrapped_sql}, {bare_sql})"

    return struct_sql({field: image_json_sql(field) for field in _IMAGE_FIELDS})


def image_field_names_sql() -> str:
    """Build SQL that lists all field names in a parsed message's image. It reparses the JSON, so guard it with a cheap check."""
    before, after = (_extract_payload_sql(f".{field}") for field in _IMAGE_FIELDS)
    return f"json_object_keys(IF(is_deleted, {before}, {after}))"


def image_has_field_sql(name: str) -> str:
    """Build SQL that checks whether a struct image's field was present in the original message, even if null."""
    return f"(image.`{name}` IS NOT NULL OR {_has_field_sql(name, image_field_names_sql())})"


def verbatim_field_sql(name: str) -> str:
    """Build SQL that reparses the JSON to extract an image field with its original number formatting. `name` is a SQL expression."""
    image_path_sql = (
        "IF(is_wrapped, '$.payload', '$'), IF(is_deleted, '.before', '.after')"
    )
    return extract_verbatim(
        _VALUE_TEXT_SQL, f"""concat({image_path_sql}, "['", {name}, "']")"""
    )


def exact_text_sql(text: str, name: str) -> str:
    """Build SQL that restores the original number formatting of a field read as a string.

    The parser reformats floating-point numbers, including those nested in objects and arrays.
    """
    return f"IF({text} RLIKE r'{_REFORMATTED_VALUE_PATTERN}', coalesce({verbatim_field_sql(name)}, {text}), {text})"


def parse_image_sql(image_type: str) -> str:
    """Build SQL that reparses a parsed message's image as `image_type`."""
    select_image_sql = "IF(is_deleted, {0}.before, {0}.after)".format
    return let(
        {
            "_value": f"from_json({_VALUE_TEXT_SQL}, 'struct<{_envelope_fields_ddl(image_type)}>')"
        },
        f"IF(is_wrapped, {select_image_sql('_value.payload')}, {select_image_sql('_value')})",
    )


def parse_messages(
    messages: DataFrame,
    image_type: str | None = None,
    read_image: str = "image",
    open_despite_key: bool = False,
) -> DataFrame:
    """Parse each CDC envelope once, without failing on malformed content or dropping rows. Adds these columns:

    - `error`: why the message is malformed, or null if it is valid.
    - `is_wrapped`: whether the envelope is nested under `payload`.
    - `has_payload`: whether the unwrapped envelope is a non-empty object. False for a malformed
      message, unless only its key is invalid and `open_despite_key` is set.
    - `op`, `source_ts_ms`, `envelope_ts_ms`: fields from the payload; `is_deleted` is true when op is `d`.
    - `event_ts_ms`: the source timestamp, or the envelope timestamp if that is missing or 0.
    - `image`, if `image_type` is given: `before` for a delete and `after` otherwise; null unless it is an object.
      `read_image` is a SQL expression that transforms it inline, which avoids copying a wide image between steps.
    """

    def payload_struct_sql(envelope: str) -> str:
        fields = {
            name: f"{envelope}.{name}"
            for name in ("op", "ts_ms", *(_IMAGE_FIELDS if image_type else ()))
        }
        return struct_sql({**fields, "source_ts_ms": f"{envelope}.source.ts_ms"})

    has_payload_field = _has_field_sql(
        "payload", f"json_object_keys({_VALUE_TEXT_SQL})"
    )
    has_invalid_key = f"length(key_bytes) > 0 AND NOT {_KEY_TEXT_SQL} RLIKE r'{_SERIAL_KEY_PATTERN}' AND NOT {is_json(_KEY_TEXT_SQL)}"
    skip_payload = (
        "_value IS NULL" if open_despite_key else "_value IS NULL OR _bad_key"
    )
    bindings = {
        "_value": parse_object(_VALUE_TEXT_SQL, _envelope_fields_ddl(image_type)),
        "_bad_key": f"({has_invalid_key}) IS TRUE",
        "is_wrapped": f"_value IS NOT NULL AND (_value.payload IS NOT NULL OR {has_payload_field})",
        "_payload": f"""CASE WHEN {skip_payload} THEN NULL
                             WHEN is_wrapped THEN {payload_struct_sql("_value.payload")} ELSE {payload_struct_sql("_value")} END""",
        "is_deleted": "_payload.op <=> 'd'",
    }
    payload_has_fields = f"_payload.op IS NOT NULL OR array_size(json_object_keys({_extract_payload_sql('')})) > 0"
    columns = {
        "error": f"""CASE WHEN _bad_key THEN 'the key is not UTF-8 JSON'
                          WHEN _value IS NOT NULL OR value_bytes IS NULL OR length(value_bytes) = 0 THEN NULL
                          WHEN is_valid_utf8({_VALUE_TEXT_SQL}) THEN 'the value is not one JSON object'
                          ELSE 'the value is not UTF-8' END""",
        "is_wrapped": "is_wrapped",
        "has_payload": f"(_payload IS NOT NULL AND ({payload_has_fields})) IS TRUE",
        "op": "_payload.op",
        "is_deleted": "is_deleted",
        "source_ts_ms": "_payload.source_ts_ms",
        "envelope_ts_ms": "_payload.ts_ms",
        "event_ts_ms": "IF(_payload.source_ts_ms != 0, _payload.source_ts_ms, _payload.ts_ms)",
    }
    if image_type:
        columns["image"] = let(
            {"image": "IF(is_deleted, _payload.before, _payload.after)"}, read_image
        )
    return with_columns_evaluated_once(messages, columns, bindings)


def parse_changes(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Parse the topics' messages with `UNTYPED_IMAGE_SCHEMA` and keep those with a non-empty image, without validating types."""
    image_sql = (
        f"transform_values(image, (_name, _text) -> {exact_text_sql('_text', '_name')})"
    )
    return parse_messages(
        messages.where(in_topics(topics)), UNTYPED_IMAGE_SCHEMA, image_sql
    ).where("size(image) > 0")


def deduplicate_new_messages(
    messages: DataFrame, stored: DataFrame | None, arrivals: DataFrame | None = None
) -> DataFrame:
    """Deduplicate messages by ID, excluding those already in `stored`; see `exclude_stored_messages`."""
    return exclude_stored_messages(messages, stored, arrivals).dropDuplicates(
        list(MESSAGE_ID_COLUMNS)
    )


def exclude_stored_messages(
    messages: DataFrame,
    stored: DataFrame | None,
    arrivals: DataFrame | None = None,
    day_column: str | None = None,
) -> DataFrame:
    """Return the messages not in `stored`. Small batches avoid a shuffle; large ones usually shuffle only IDs.

    A redelivery keeps its arrival time, so only stored rows within the batch's `kafka_ts` range are scanned.
    The rest are skipped using Parquet statistics and, given an arrival-date `day_column`, partition pruning.
    If `messages` is expensive to compute, pass `arrivals` to supply the batch's count, time range and IDs.
    """
    if stored is None:
        return messages
    arrivals = messages if arrivals is None else arrivals
    join_keys = list(MESSAGE_ID_COLUMNS)
    batch_size, *min_max_ts = arrivals.agg(
        count("*"), F.min("kafka_ts"), F.max("kafka_ts")
    ).first()
    if not batch_size:
        return messages
    ts_bounds = [instant(ts) for ts in min_max_ts]
    known = stored.where(col("kafka_ts").between(*ts_bounds))
    known = (
        known.where(col(day_column).between(*map(day_of, ts_bounds)))
        if day_column
        else known
    ).select(join_keys)
    if batch_size > MAX_BROADCAST_IDS:
        return _filter_new_offsets(messages, arrivals.select(join_keys), known)
    # Stored messages are unique, so the matching IDs cannot outnumber the batch and are safe to broadcast.
    known = broadcast(
        known.join(broadcast(arrivals.select(join_keys)), join_keys, "left_semi")
    )
    return messages.join(known, join_keys, "left_anti").select(messages.columns)


def _filter_new_offsets(
    messages: DataFrame, batch_ids: DataFrame, known: DataFrame
) -> DataFrame:
    """Return messages above their Kafka partition's highest `known` offset, plus late arrivals that fill gaps below it."""
    *partition_cols, offset_col = join_keys = list(MESSAGE_ID_COLUMNS)
    max_offsets = broadcast(
        materialize(known.groupBy(partition_cols).agg(F.max(offset_col).alias("_end")))
    )
    is_within_max_offset = expr(f"({offset_col} <= _end) IS TRUE")
    late_ids = materialize(
        batch_ids.join(max_offsets, partition_cols)
        .where(is_within_max_offset)
        .select(join_keys)
        .join(known, join_keys, "left_anti")
        .distinct()
    )
    if (late_count := late_ids.count()) > MAX_BROADCAST_IDS:
        return messages.join(known, join_keys, "left_anti").select(messages.columns)
    joined = messages.join(max_offsets, partition_cols, "left")
    is_new = ~is_within_max_offset
    if late_count:
        joined = joined.join(
            broadcast(late_ids.withColumn("_is_late", lit(True))), join_keys, "left"
        )
        is_new |= col("_is_late")
    return joined.where(is_new).select(messages.columns)


def _envelope_fields_ddl(image_type: str | None) -> str:
    images_ddl = f", before: {image_type}, after: {image_type}" if image_type else ""
    payload_ddl = (
        f"op: string, ts_ms: bigint, source: struct<ts_ms: bigint>{images_ddl}"
    )
    return f"{payload_ddl}, payload: struct<{payload_ddl}>"


def _has_field_sql(name: str, members: str) -> str:
    """Build SQL that checks whether `name` is in `members`, a SQL expression that lists field names.

    Listing fields requires parsing, so it only runs if the message value contains the name or an escaped ASCII letter.
    """
    # A regex with a literal prefix can skip ahead through the value, whereas `contains` checks every byte.
    has_name, has_escape = (
        f"{_VALUE_TEXT_SQL} RLIKE r'{pattern}'"
        for pattern in (rf"\Q{name}\E", r"\\u00[3-7]")
    )
    return f"(({has_name} OR {has_escape}) AND array_contains({members}, '{name}'))"


def _extract_payload_sql(path: str) -> str:
    """Build SQL that reparses the value to extract the payload, or its field at a path like `.after`, as a string."""
    bare_sql, wrapped_sql = (
        f"get_json_object({_VALUE_TEXT_SQL}, '{root}{path}')"
        for root in ("$", "$.payload")
    )
    return f"IF(is_wrapped, {wrapped_sql}, {bare_sql})"
