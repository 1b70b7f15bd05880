"""Key distribution across hash buckets, and detection of hot keys that can skew loads and joins."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    spark_partition_id,
)

from tidevault.functions.hashing import hash_key
from tidevault.operators.rows import all_not_null, union_all
from tidevault.sources.tables import LOG_TABLE, read_tables

BUCKETS = 64
HOT_SHARE = 0.005
# Pre-merge each key set's sketches in this many tasks, so that no task reads the sketches of every input split.
_MERGE_TASKS = 256


def union_key_sets(key_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Union named single-column DataFrames into (`key_set`, `key_value`) rows, dropping null keys."""
    labeled_dfs = (
        df.toDF("key_value").withColumn("key_set", lit(name))
        for name, df in key_sets.items()
    )
    return union_all(labeled_dfs).where(all_not_null("key_value"))


def compute_bucket_distribution(
    keys_df: DataFrame, buckets: int = BUCKETS
) -> DataFrame:
    """Count rows, distinct keys, hash collisions and the largest key's rows per key set and hash bucket."""
    return (
        keys_df.groupBy("key_set", "key_value")
        .agg(count("*").alias("rows"))
        .withColumn("hash", hash_key(col("key_value")))
        .groupBy("key_set", pmod("hash", lit(buckets)).cast("int").alias("bucket"))
        .agg(
            F.sum("rows").alias("source_rows"),
            count("*").alias("business_keys"),
            (count("*") - count_distinct("hash")).alias("collisions"),
            F.max("rows").alias("largest_key_rows"),
        )
    )


def find_heavy_hitters(keys_df: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """Return every key with at least `share` of its key set's rows, and none below 80% of that threshold.

    Frequent-items sketches are built in one pass, and only the sketches are shuffled. A sketch with m counters has
    an error of at most 3.5 / m of the row count, so the size used here keeps the error under 10% of `share`.
    """
    num_counters = math.ceil(35 / share)
    num_candidates = math.ceil(2 / share)
    return (
        keys_df.withColumn("task", spark_partition_id() % _MERGE_TASKS)
        .groupBy("key_set", "task")
        .agg(
            expr(f"approx_top_k_accumulate(key_value, {num_counters}) AS sketch"),
            count("*").alias("rows"),
        )
        .groupBy("key_set")
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(
            "key_set",
            f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (key_value, estimated_rows)",
            "total_rows",
        )
        .where(col("estimated_rows") >= 0.9 * share * col("total_rows"))
    )


def hash_key_audit(
    spark: SparkSession, data_dir: str, buckets: int = BUCKETS
) -> DataFrame:
    """Audit the highest-volume hubs' hash keys for collisions, uneven bucket distribution and row skew."""
    orders_df, items_df = read_tables(spark, data_dir, "shop_orders", "order_items")
    key_sets = {
        "hub_user": orders_df.select("user_external_id"),
        "hub_order": items_df.select("order_external_id"),
        "hub_product": items_df.select("product_sku"),
    }
    return compute_bucket_distribution(
        union_key_sets(key_sets), buckets
    ).withColumnRenamed("key_set", "hub_name")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = HOT_SHARE
) -> DataFrame:
    """Detect hot keys in the log, order items and orders using approximate counts."""
    messages_df, items_df, orders_df = read_tables(
        spark, data_dir, LOG_TABLE, "order_items", "shop_orders"
    )
    key_sets = {
        "message_key": messages_df.selectExpr(
            "concat(topic, '|', make_valid_utf8(CAST(key_bytes AS STRING)))"
        ),
        "product": items_df.select("product_sku"),
        "customer": orders_df.select("user_external_id"),
    }
    return find_heavy_hitters(union_key_sets(key_sets), share)
