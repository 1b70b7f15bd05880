"""Order facts: fulfilment milestones, time spent in each status and comparisons with catalog prices."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, when, zeroifnull

from tidevault.cdc.changes import get_change_history
from tidevault.cdc.messages import ARRIVAL_ORDER
from tidevault.functions.times import (
    SECOND,
    micros_between,
    minutes_between,
    truncate_to_month,
)
from tidevault.model import shop_model
from tidevault.operators.as_of import as_of_join
from tidevault.operators.quantiles import summarize_distribution
from tidevault.operators.rows import all_not_null, left_join
from tidevault.operators.timeline import Timeline, previous_row
from tidevault.sources.tables import read_log, read_table, read_tables
from tidevault.storage.store import TableStore

MILESTONE_STATUSES = ("paid", "cancelled")
_DURATION_QUANTILES = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}


def build_fulfilment_facts(
    orders: DataFrame, status_history: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return one row per order with its milestones. An order is delivered once all of its shipments are delivered."""
    status = col("new_status")
    milestones = (
        status_history.where(status.isin(*MILESTONE_STATUSES))
        .groupBy("order_external_id")
        .agg(
            *(
                F.min(when(status == name, col("changed_at"))).alias(f"{name}_at")
                for name in MILESTONE_STATUSES
            )
        )
    )
    shipment_stats = shipments.groupBy("order_external_id").agg(
        count("*").alias("shipment_count"),
        F.min("dispatched_date").alias("first_dispatched_at"),
        when(
            every(all_not_null("actual_delivery_date")), F.max("actual_delivery_date")
        ).alias("delivered_at"),
    )
    return left_join(orders, "order_external_id", milestones, shipment_stats).select(
        "order_id",
        "order_date",
        *(f"{name}_at" for name in MILESTONE_STATUSES),
        zeroifnull("shipment_count").alias("shipment_count"),
        "first_dispatched_at",
        "delivered_at",
        minutes_between("order_date", "first_dispatched_at").alias(
            "minutes_to_dispatch"
        ),
        minutes_between("order_date", "delivered_at").alias("minutes_to_delivery"),
    )


def compute_status_durations(status_history: DataFrame) -> DataFrame:
    """Count each status transition per month and summarize the time spent in the previous status.

    Consecutive duplicate statuses are timed from their first occurrence.
    """
    valid_history = status_history.where(
        all_not_null("order_external_id", "new_status", "changed_at")
    )
    transitions = (
        Timeline.of(valid_history, ["order_external_id"], ["changed_at", "history_id"])
        .changes_in("new_status")
        .scan(entered=previous_row("new_status", "changed_at"))
        .rows.where(all_not_null("entered"))
        .select(
            truncate_to_month("changed_at").alias("month"),
            col("entered.new_status").alias("from_status"),
            col("new_status").alias("to_status"),
            (micros_between("entered.changed_at", "changed_at") / SECOND).alias(
                "seconds"
            ),
        )
    )
    stats = summarize_distribution(
        transitions,
        ["month", "from_status", "to_status"],
        "seconds",
        _DURATION_QUANTILES,
    )
    return stats.withColumnsRenamed({"size": "moves", "mean": "avg_seconds"})


def with_catalog_prices(order_items: DataFrame, messages: DataFrame) -> DataFrame:
    """Join each order line to the latest catalog price in the CDC log as of the line's creation time."""
    price_history = get_change_history(
        messages, shop_model().table("products"), "price"
    )
    order_lines = order_items.select(
        "order_item_id", "product_sku", "unit_price", "created_at"
    )
    return as_of_join(
        order_lines, price_history, "product_sku", "created_at", ARRIVAL_ORDER
    ).selectExpr(
        "order_item_id",
        "product_sku",
        "unit_price",
        "IF(in_force.is_deleted, NULL, in_force.price) AS catalog_price",
        "IF(in_force.is_deleted, NULL, in_force.kafka_ts) AS catalog_as_of",
        "unit_price - catalog_price AS price_gap",
    )


def order_fulfilment_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one fact row per order, from placement through payment and dispatch to delivery."""
    facts = build_fulfilment_facts(
        *read_tables(
            spark, data_dir, "shop_orders", "order_status_history", "shipments"
        )
    )
    return TableStore(spark, target).publish("fact_order_fulfilment", facts)


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order status transition counts and time spent in each status, per month."""
    return compute_status_durations(read_table(spark, data_dir, "order_status_history"))


def order_line_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order line's price with the catalog price in effect when the line was created."""
    return with_catalog_prices(
        read_table(spark, data_dir, "order_items"), read_log(spark, data_dir)
    )
