"""The delivery mart: each warehouse's orders, packages, processing time and delays per dispatch date."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    lead,
    try_divide,
    when,
)

from tidevault.cdc.changes import get_change_history
from tidevault.cdc.messages import ARRIVAL_ORDER
from tidevault.functions.numbers import sum_or_zero
from tidevault.functions.times import (
    MINUTE,
    DateRange,
    date_range,
    day_of,
    epoch_micros,
    now,
    in_date_range,
)
from tidevault.marts import MARTS
from tidevault.model import shop_model
from tidevault.operators.rows import all_not_null
from tidevault.operators.timeline import Timeline
from tidevault.quality.constraints import require_unique
from tidevault.sources.tables import read_log, read_table
from tidevault.storage.scratch import scratch_scope
from tidevault.storage.store import Transaction
from tidevault.storage.upkeep import list_folders_for_days
from tidevault.vault.loads import open_shop_vault
from tidevault.vault.reading import Vault

DELIVERY_MART = "warehouse_delivery_daily"
VAULT_TABLES = (
    "hub_warehouse",
    "link_order_user",
    "link_shipment_order",
    "link_shipment_warehouse",
    "sat_order_details",
    "sat_shipment_details",
    "sat_warehouse_details",
)
# Statuses of shipments that will never be delivered.
ABANDONED_STATUSES = ("failed_delivery", "cancelled")
# Shipment columns that the mart depends on.
MART_INPUTS = (
    "status",
    "package_count",
    "dispatched_date",
    "estimated_delivery_date",
    "actual_delivery_date",
)
NIGHTLY_LOAD_HOUR = 3


def is_delayed() -> Column:
    """Return whether a shipment arrived after its estimated date, or was abandoned and already overdue at dispatch."""
    estimated_date = day_of("estimated_delivery_date")
    actual_date = day_of("actual_delivery_date")
    is_overdue_and_abandoned = (estimated_date < day_of("dispatched_date")) & col(
        "status"
    ).isin(*ABANDONED_STATUSES)
    return when(actual_date.isNull(), is_overdue_and_abandoned).otherwise(
        actual_date > estimated_date
    )


def build_daily_deliveries(vault: Vault, days: DateRange | None = None) -> DataFrame:
    """Build the mart rows for a range of dispatch dates (default: all). `warehouse_id` is a rank within each date.

    Links are never end-dated, so a rerouted shipment counts toward each of its warehouses, and its packages are
    counted once per customer ever linked to its order. `dq_link_cardinality` lists the affected keys.
    """
    shipment_key = "shipment_external_id"
    order_key = "order_external_id"
    grain = ["shipment_date", "warehouse_code"]
    dispatch_filter = (
        in_date_range("dispatched_date", *days)
        if days
        else all_not_null("dispatched_date")
    )
    # Pre-aggregate shipments per order to avoid join fan-out between an order's shipments and customers.
    order_totals = (
        vault.current("sat_shipment_details")
        .where(dispatch_filter)
        .join(
            vault.read("link_shipment_warehouse").select(
                shipment_key, "warehouse_code"
            ),
            shipment_key,
        )
        .join(
            vault.read("link_shipment_order").select(shipment_key, order_key),
            shipment_key,
        )
        .groupBy(
            day_of("dispatched_date").alias("shipment_date"),
            "warehouse_code",
            order_key,
        )
        .agg(
            count("*").alias("shipments"),
            sum_or_zero("package_count").alias("packages"),
            count_if(is_delayed()).alias("delayed"),
            F.sum(epoch_micros("dispatched_date").cast("decimal(18,0)")).alias(
                "dispatch_micros"
            ),
        )
    )
    processing_micros = col("dispatch_micros") - col("shipments") * epoch_micros(
        "order_date"
    ).cast("decimal(18,0)")
    shipments_with_order_date = when(all_not_null("order_date"), col("shipments"))
    measures = {
        "order_count": count_distinct(order_key).cast("int"),
        "total_shipment_qty": F.sum("packages"),
        "avg_processing_time_min": F.sum(processing_micros).cast("double")
        / F.sum(shipments_with_order_date)
        / MINUTE,
        "delayed_orders_count": F.sum("delayed").cast("int"),
        "unique_customers_count": count_distinct("user_external_id").cast("int"),
    }
    warehouses = vault.read("hub_warehouse").join(
        vault.current("sat_warehouse_details"), "warehouse_code"
    )
    return (
        order_totals.join(
            vault.current("sat_order_details").select(order_key, "order_date"),
            order_key,
        )
        .join(
            vault.read("link_order_user").select(order_key, "user_external_id"),
            order_key,
            "left",
        )
        .groupBy(*grain)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(warehouses, "warehouse_code", "left")
        .select(
            "shipment_date",
            dense_rank()
            .over(Window.partitionBy("shipment_date").orderBy("warehouse_code"))
            .alias("warehouse_id"),
            "warehouse_code",
            coalesce("warehouse_name", "warehouse_code").alias("warehouse_name"),
            *measures,
        )
    )


def load_delivery_mart(
    transaction: Transaction, vault: Vault, days: DateRange | None = None
) -> DataFrame:
    """Overwrite the mart's partitions for a date range (default: all) and return the written rows.

    Partitions in the range that no longer have shipments are cleared. Partitions outside it are unchanged.
    """
    deliveries = build_daily_deliveries(vault, days).withColumn("loaded_at", now())
    partitions_to_replace = list_folders_for_days(transaction, DELIVERY_MART, days)
    written_rows = transaction.append(
        DELIVERY_MART, deliveries, ["shipment_date"], replacing=partitions_to_replace
    )
    require_unique(written_rows, ["shipment_date", "warehouse_id"])
    return written_rows


def find_stale_dates(
    messages: DataFrame, load_hour: int = NIGHTLY_LOAD_HOUR
) -> DataFrame:
    """Find dispatch dates with shipment changes that arrived after their load at `load_hour` on the following day."""
    changes = get_change_history(
        messages, shop_model().table("shipments"), *MART_INPUTS
    )
    affected_dates = array_distinct(
        array(day_of("dispatched_date"), day_of("before.dispatched_date"))
    )
    return (
        Timeline.of(changes, ["shipment_external_id"], ARRIVAL_ORDER)
        .changes_in(*MART_INPUTS)
        .rows.select(
            "shipment_external_id",
            "kafka_ts",
            explode(affected_dates).alias("shipment_date"),
        )
        .where(
            f"kafka_ts > CAST(shipment_date AS TIMESTAMP_NTZ) + INTERVAL {24 + load_hour} HOURS"
        )
        .groupBy("shipment_date")
        .agg(
            count("*").alias("late_changes"),
            count_distinct("shipment_external_id").alias("shipments"),
            F.max("kafka_ts").alias("last_change_at"),
        )
    )


def compute_rolling_weekly_dispatches(shipments: DataFrame) -> DataFrame:
    """Compute each warehouse's rolling seven-day metrics for every date from its first dispatch to its last."""
    warehouse_window = Window.partitionBy("warehouse_code").orderBy("shipment_date")
    measures = ("shipments", "packages", "delayed")
    daily_totals = (
        shipments.where(all_not_null("origin_warehouse_code", "dispatched_date"))
        .withColumnRenamed("origin_warehouse_code", "warehouse_code")
        .groupBy("warehouse_code", day_of("dispatched_date").alias("shipment_date"))
        .agg(count("*"), sum_or_zero("package_count"), count_if(is_delayed()))
        .toDF("warehouse_code", "shipment_date", *measures)
        .withColumn(
            "quiet_until",
            coalesce(lead("shipment_date").over(warehouse_window) - 1, "shipment_date"),
        )
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(quiet_until, shipment_date))) AS days_later",
        )
        .selectExpr(
            "warehouse_code",
            "shipment_date + days_later AS shipment_date",
            *(f"IF(days_later = 0, {name}, 0) AS {name}" for name in measures),
        )
    )
    rolling_window = warehouse_window.rowsBetween(-6, Window.currentRow)
    return (
        daily_totals.withColumns(
            {f"{name}_7d": F.sum(name).over(rolling_window) for name in measures}
        )
        .withColumn("delay_rate_7d", try_divide("delayed_7d", "shipments_7d"))
        .drop("packages", "delayed")
    )


def delivery_mart_backfill(
    spark: SparkSession,
    data_dir: str | None,
    target: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill the delivery mart for a date range (default: all) in a single run.

    Reads the vault at `target`, after loading the CDC log from `data_dir` if given.
    """
    days = date_range(first_day, last_day)
    vault = open_shop_vault(spark, data_dir, target, VAULT_TABLES)
    with scratch_scope(spark), vault.store.area(MARTS).transaction() as transaction:
        return load_delivery_mart(transaction, vault, days).drop("loaded_at")


def load_business_date(
    spark: SparkSession,
    data_dir: str | None,
    target: str | None = None,
    business_date: date | None = None,
    interval_start: datetime | None = None,
) -> DataFrame:
    """Load one business date of the delivery mart, by default the day before the scheduled interval's start.

    Unscheduled runs use the current time as the interval start, so they default to yesterday in UTC.
    """
    date_to_load = business_date or (
        interval_start or datetime.now(UTC)
    ).date() - timedelta(days=1)
    return delivery_mart_backfill(spark, data_dir, target, date_to_load, date_to_load)


def delivery_mart_daily(
    spark: SparkSession,
    data_dir: str | None,
    target: str | None = None,
    business_date: date = date(2025, 6, 16),
) -> DataFrame:
    """Load and return one business date of the delivery mart, by default the day after the shop's order peak."""
    return load_business_date(spark, data_dir, target, business_date)


def delivery_mart_stale_dates(
    spark: SparkSession, data_dir: str, load_hour: int = NIGHTLY_LOAD_HOUR
) -> DataFrame:
    """Find the delivery mart's business dates that are stale due to late-arriving shipment changes."""
    return find_stale_dates(read_log(spark, data_dir), load_hour)


def delivery_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse's dispatches, packages and delay rate over a rolling seven-day window."""
    return compute_rolling_weekly_dispatches(read_table(spark, data_dir, "shipments"))
