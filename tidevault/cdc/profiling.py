"""Profiles the data that producers send: encodings, field names and fields missing from the model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tidevault.cdc.changes import get_valid_changes
from tidevault.cdc.decoding import (
    case_by_topic,
    image_type,
    raw_field_sql,
    source_field_name_sql,
)
from tidevault.cdc.messages import (
    MESSAGE_ID_COLUMNS,
    in_topics,
    parse_changes,
    parse_messages,
    table_name,
)
from tidevault.functions.field_types import Date, Decimal, Timestamp, TimestampDay
from tidevault.functions.sql_text import string_literal_list
from tidevault.model import Field, Model, SourceTable, shop_model
from tidevault.operators.rows import with_columns_evaluated_once
from tidevault.sources.tables import read_log
from tidevault.storage.scratch import materialize

# Amounts are reported with up to this many integer digits, so values that overflow their column stay visible.
_REPORTED_INTEGER_DIGITS = 30


def profile_time_encodings(messages: DataFrame, model: Model) -> DataFrame:
    """Return each change's date and timestamp attributes with their detected encoding.

    `decoded_by_name` shows what a loader that infers types from names would store instead: it truncates
    timestamps named `*_date` to the day.
    """

    def profile_sql(field: Field) -> str:
        named_as_date = isinstance(field.type, Timestamp) and field.name.endswith(
            "_date"
        )
        inferred_type = TimestampDay() if named_as_date else field.type
        return f"""named_struct('encoding', {field.type.encoding("raw")},
                                'decoded', CAST({field.type.decode("raw")} AS TIMESTAMP_NTZ),
                                'decoded_by_name', CAST({inferred_type.decode("raw")} AS TIMESTAMP_NTZ))"""

    profiled = _describe_attributes(messages, model, (Date, Timestamp), profile_sql)
    return profiled.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "field",
        "IF(decoded IS NULL, 'invalid', encoding) AS encoding",
        "decoded",
        "decoded_by_name",
    ).distinct()


def profile_decimal_encodings(messages: DataFrame, model: Model) -> DataFrame:
    """Return each change's decimal attributes with their encoding and whether they fit the column type."""

    def profile_sql(field: Field) -> str:
        precision = field.type.precision
        scale = field.type.scale
        widened_type = Decimal(min(_REPORTED_INTEGER_DIGITS + scale, 38), scale)
        return f"""named_struct('encoding', {field.type.encoding("raw")},
                                'amount', try_cast({widened_type.decode("raw")} AS DECIMAL(38, 8)),
                                'too_large', try_cast('1E{precision - scale}' AS DECIMAL(38, 8)))"""

    profiled = _describe_attributes(messages, model, (Decimal,), profile_sql)
    fits_sql = "coalesce(abs(amount) < too_large, amount IS NOT NULL) AS fits"
    return profiled.selectExpr(
        *MESSAGE_ID_COLUMNS, "field", "encoding", "amount", fits_sql
    ).distinct()


def _describe_attributes(
    messages: DataFrame,
    model: Model,
    field_types: tuple[type, ...],
    profile_sql: Callable[[Field], str],
) -> DataFrame:
    """Return one row per change and non-null attribute of `field_types`, with the `profile_sql` struct flattened.

    Attributes with identical profiling SQL share one expression, which keeps the query plan small.
    """
    exprs_by_table = {
        table: {
            field: profile_sql(field)
            for field in table.attributes
            if isinstance(field.type, field_types)
        }
        for table in model.tables
    }
    exprs_by_table = {
        table: fields for table, fields in exprs_by_table.items() if fields
    }
    distinct_exprs = list(
        dict.fromkeys(
            sql for fields in exprs_by_table.values() for sql in fields.values()
        )
    )

    def attribute_array_sql(table: SourceTable) -> str:
        entries = [
            f"named_struct('field', '{field.name}', 'rule', {distinct_exprs.index(sql)}, 'raw', {raw_field_sql(field)})"
            for field, sql in exprs_by_table[table].items()
        ]
        return f"array({', '.join(entries)})"

    changes = parse_messages(
        messages.where(in_topics([table.topic for table in exprs_by_table])),
        image_type(field for fields in exprs_by_table.values() for field in fields),
    )
    attributes_sql = case_by_topic(
        {table: attribute_array_sql(table) for table in exprs_by_table}
    )
    exploded = changes.selectExpr(
        *MESSAGE_ID_COLUMNS,
        f"inline(filter({attributes_sql}, entry -> entry.raw IS NOT NULL))",
    )
    branches = " ".join(
        f"WHEN {index} THEN {sql}" for index, sql in enumerate(distinct_exprs)
    )
    return with_columns_evaluated_once(
        exploded, {"result": f"CASE rule {branches} END"}
    ).select(*MESSAGE_ID_COLUMNS, "field", "result.*")


def profile_key_resolution(messages: DataFrame, model: Model) -> DataFrame:
    """For each valid change, report which source field resolved each key that has multiple aliases."""

    def resolution_exprs(table: SourceTable) -> list[str]:
        return [
            f"""named_struct('entity', '{key.hub.entity}',
                             'own_key', CAST(`{table.key_columns[0]}` AS STRING),
                             'resolved_field', {source_field_name_sql(key.fields)},
                             'resolved_key', CAST(`{key.hub.key.name}` AS STRING))"""
            for key in table.keys
            if len(key.names) > 1
        ]

    exprs_by_table = {
        table: f"array({', '.join(resolution_exprs(table))})"
        for table in model.tables
        if resolution_exprs(table)
    }
    key_fields = [
        field for table in exprs_by_table for key in table.keys for field in key.fields
    ]
    return (
        get_valid_changes(messages, Model(tuple(exprs_by_table)), kept=key_fields)
        .selectExpr(*MESSAGE_ID_COLUMNS, f"inline({case_by_topic(exprs_by_table)})")
        .distinct()
        .withColumn(
            "link_complete", expr("own_key IS NOT NULL AND resolved_key IS NOT NULL")
        )
    )


def profile_schema_drift(messages: DataFrame, model: Model) -> DataFrame:
    """Report presence and non-null counts, first and last seen times, and model coverage per source table and field."""
    field_entries_sql = "map_entries(transform_values(image, (name, raw) -> raw IS NOT NULL)) AS members"
    # There are few distinct field layouts, so aggregating by layout first avoids exploding every image.
    layout_stats = materialize(
        parse_changes(messages, model.topics)
        .selectExpr(*MESSAGE_ID_COLUMNS, "kafka_ts", field_entries_sql)
        .distinct()
        .groupBy("topic", "members")
        .agg(
            count("*").alias("images"),
            F.min("kafka_ts").alias("first_seen"),
            F.max("kafka_ts").alias("last_seen"),
        )
    )
    field_stats = (
        layout_stats.selectExpr("*", "inline(members) AS (field, is_filled)")
        .groupBy("topic", "field")
        .agg(
            F.sum("images").alias("images"),
            F.sum(when(col("is_filled"), col("images")).otherwise(0)).alias("non_null"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    topic_totals = layout_stats.groupBy("topic").agg(
        F.sum("images").alias("all_images")
    )
    is_loaded_exprs = {
        table: f"field IN ({string_literal_list(field.member for field in table.fields)})"
        for table in model.tables
    }
    return field_stats.join(topic_totals, "topic").select(
        table_name().alias("source_table"),
        "field",
        "images",
        "non_null",
        (col("all_images") - col("images")).alias("absent"),
        "first_seen",
        "last_seen",
        expr(case_by_topic(is_loaded_exprs)).alias("is_loaded"),
    )


def cdc_normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log's dates and timestamps from epoch days, seconds, milliseconds, microseconds or text."""
    return profile_time_encodings(read_log(spark, data_dir), shop_model())


def cdc_decode_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log's prices, sizes and coordinates, and flag values that overflow their column."""
    return profile_decimal_encodings(read_log(spark, data_dir), shop_model())


def cdc_parent_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve keys sent under different field names, and report which changes produce a complete link."""
    return profile_key_resolution(read_log(spark, data_dir), shop_model())


def cdc_schema_drift(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Profile row images to detect new, renamed and omitted fields."""
    return profile_schema_drift(read_log(spark, data_dir), model or shop_model())
