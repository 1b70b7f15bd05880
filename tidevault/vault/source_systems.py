"""The source system dimension, referenced by every vault row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidevault.cdc.messages import MESSAGE_ID_COLUMNS, service_name
from tidevault.functions.hashing import hash_key
from tidevault.functions.times import now
from tidevault.model import Source
from tidevault.operators.rows import literal_rows
from tidevault.storage.store import Transaction

SOURCE_SYSTEM = "source_system"


def source_rows(registrations: DataFrame) -> DataFrame:
    """Build new dimension rows from `source_code`, `source_name` and `source_description`."""
    return registrations.select(
        hash_key(col("source_code")).alias("source_system_id"),
        "source_code",
        "source_name",
        "source_description",
        lit(True).alias("is_active"),
        now().alias("created_at"),
        now().alias("updated_at"),
    )


def upsert_sources(transaction: Transaction, sources: Sequence[Source]) -> DataFrame:
    """Upsert sources by code and return the dimension with each row's `action`: inserted, updated or kept.

    Matched rows get the new name, description and `updated_at`; their ID and `created_at` are preserved.
    """
    source_records = [
        {
            "source_code": source.code,
            "source_name": source.name,
            "source_description": lit(source.description).cast("string"),
        }
        for source in {source.code: source for source in sources}.values()
    ]
    incoming = source_rows(literal_rows(transaction.spark, source_records))
    existing = (
        transaction.read(SOURCE_SYSTEM)
        if SOURCE_SYSTEM in transaction.tables
        else incoming.limit(0)
    )
    joined = existing.alias("old").join(
        incoming.alias("new"), ["source_system_id", "source_code"], "full"
    )
    merged = joined.selectExpr(
        "source_system_id",
        "source_code",
        *(
            f"IF(new.is_active, new.{name}, old.{name}) AS {name}"
            for name in ("source_name", "source_description")
        ),
        *(
            f"coalesce(old.{name}, new.{name}) AS {name}"
            for name in ("is_active", "created_at")
        ),
        "coalesce(new.updated_at, old.updated_at) AS updated_at",
    )
    actions = joined.selectExpr(
        "source_code",
        """CASE WHEN old.created_at IS NULL THEN 'inserted'
                WHEN new.created_at IS NULL THEN 'kept' ELSE 'updated' END AS action""",
    )
    return transaction.replace(SOURCE_SYSTEM, merged).join(actions, "source_code")


def with_source_id(
    df: DataFrame, source_code: Column, dimension: DataFrame
) -> DataFrame:
    """Add `source_system_id` by looking up each row's code in the dimension. Unknown codes get null."""
    id_lookup = dimension.select(col("source_code").alias("_code"), "source_system_id")
    return df.join(id_lookup, source_code == col("_code"), "left").drop("_code")


def register_source_lookup(spark: SparkSession) -> None:
    """Register the SQL function `source_id(code)`, which looks up IDs in the session's view of the dimension."""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION source_id(code STRING) RETURNS BIGINT
        RETURN SELECT max(source_system_id) FROM {SOURCE_SYSTEM} WHERE source_code = code"""
    )


def with_message_counts(dimension: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `message_count`, the number of distinct messages from each source, to the dimension."""
    topic_counts = (
        messages.select(*MESSAGE_ID_COLUMNS).distinct().groupBy("topic").count()
    )
    source_counts = (
        with_source_id(topic_counts, service_name(), dimension)
        .groupBy("source_system_id")
        .agg(F.sum("count").alias("message_count"))
    )
    return dimension.join(source_counts, "source_system_id", "left").fillna(
        0, "message_count"
    )
