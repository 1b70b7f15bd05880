"""Skew-resistant totals and running totals per group. Keys must not be null.

A window partitioned by key sorts each group in a single task. These operators instead split each group into one
bucket per shuffle partition, then combine the partial aggregates, one row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, xxhash64


def bucket_count(df: DataFrame) -> int:
    """Return the number of buckets per group. Results do not depend on this value."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_range_bucket(df: DataFrame, hash_col: Column) -> Column:
    """Map a 64-bit hash to a range bucket, preserving hash order."""
    return shiftright((shiftright(hash_col, 32) + 2**31) * bucket_count(df), 32)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt: str,
    **aggs: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group aggregates to each row, each given as (`F.sum`, `F.min` or `F.max`, column). Reads `df` twice."""
    df = df.withColumn("bucket", hash_range_bucket(df, xxhash64(salt)))
    bucket_totals = df.groupBy(*keys, "bucket").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items())
    )
    group_totals = {
        name: agg_fn(name).over(Window.partitionBy(*keys))
        for name, (agg_fn, _) in aggs.items()
    }
    return df.join(bucket_totals.withColumns(group_totals), [*keys, "bucket"]).drop(
        "bucket"
    )


def with_running_total(
    df: DataFrame,
    name: str,
    key: str,
    bucket: Column,
    order_by: Sequence[Column | str],
    weight: Column | None = None,
) -> DataFrame:
    """Add column `name` with the sum of `weight` (default 1) over the group's preceding rows. Reads `df` twice.

    `bucket` must split the `order_by` ordering into contiguous ranges, as `hash_range_bucket` does for hash order.
    """
    weight = lit(1) if weight is None else weight
    df = df.withColumn("bucket", bucket)
    bucket_totals = df.groupBy(key, "bucket").agg(F.sum(weight).alias(name))
    bucket_offsets = bucket_totals.withColumn(
        name, sum_before(F.col(name), [key], ["bucket"])
    )
    sum_in_bucket = sum_before(weight, [key, "bucket"], order_by)
    return (
        df.join(bucket_offsets, [key, "bucket"])
        .withColumn(name, F.col(name) + sum_in_bucket)
        .drop("bucket")
    )


def sum_before(
    weight: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the running sum of `weight`, excluding the current row. Use only for groups of bounded size."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(window) - weight
