"""Non-additive warehouse metrics that can't be rolled up from the delivery mart, estimated with fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tidevault.functions.times import day_of, minutes_between, truncate_to_month
from tidevault.operators.rows import all_not_null
from tidevault.sources.tables import read_tables
from tidevault.storage.store import TableStore

CUSTOMER_SKETCHES = "warehouse_customer_sketches"
# 2^15 HyperLogLog registers take at most 32 KB and give a standard error of 0.6%.
_REGISTER_BITS = 15
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def join_dispatches_to_orders(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner-join shipments dispatched from a warehouse to their orders, adding the customer and order date."""
    return (
        shipments.where(all_not_null("origin_warehouse_code", "dispatched_date"))
        .join(orders, "order_external_id")
        .selectExpr(
            "origin_warehouse_code AS warehouse_code",
            "dispatched_date",
            "user_external_id",
            "order_date",
        )
    )


def build_daily_customer_sketches(dispatches: DataFrame) -> DataFrame:
    """Count shipments to known customers and build a mergeable HLL sketch of those customers, per warehouse and day."""
    # Hash the key first because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("user_external_id"), _REGISTER_BITS)
    return (
        dispatches.where(all_not_null("user_external_id"))
        .groupBy("warehouse_code", day_of("dispatched_date").alias("day"))
        .agg(count("*").alias("shipments"), sketch.alias("sketch"))
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per warehouse by day, month and overall by merging the daily sketches."""
    periods_expr = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', NULL) AS (grain, period_start)"
    approx_customer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("warehouse_code", "grain", "period_start")
        .agg(
            F.sum("shipments").alias("shipments"),
            approx_customer_count.alias("customers"),
        )
    )


def compute_processing_quantiles(dispatches: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 minutes from order to dispatch, per warehouse and month."""
    processing_minutes = minutes_between("order_date", "dispatched_date")
    quantiles = percentile_approx(
        processing_minutes, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        dispatches.where(all_not_null("order_date"))
        .groupBy("warehouse_code", truncate_to_month("dispatched_date").alias("month"))
        .agg(
            count("*").alias("shipments"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each warehouse's daily customer sketches and estimate distinct customers by day, month and overall."""
    sketches = build_daily_customer_sketches(
        join_dispatches_to_orders(
            *read_tables(spark, data_dir, "shipments", "shop_orders")
        )
    )
    return estimate_customers_by_period(
        TableStore(spark, target).publish(CUSTOMER_SKETCHES, sketches)
    )


def approx_processing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail times from order to dispatch, which the delivery mart's mean does not capture."""
    return compute_processing_quantiles(
        join_dispatches_to_orders(
            *read_tables(spark, data_dir, "shipments", "shop_orders")
        )
    )
