"""Streaming reports on shipment scans: stalled shipments and scan volume per region."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    struct,
    window,
)

from tidevault.functions.times import HOUR, day_of, instant, micros_between
from tidevault.marts.logistics import FINAL_MOVEMENTS
from tidevault.operators.rows import all_not_null, union_all
from tidevault.sources.streams import stream_table
from tidevault.sources.tables import EXTRACTED_AT, read_tables
from tidevault.storage.store import TableStore, Transaction
from tidevault.streaming.runner import AVAILABLE_NOW, StreamSettings, run_stream
from tidevault.streaming.state import IncrementalAggregate, update_report_incrementally

STALL_AFTER_MICROS = 48 * HOUR
_SHIPMENT = "shipment_external_id"
_TIME = "movement_datetime"
_SCAN_DAYS = IncrementalAggregate(
    "shipment_stalls_scan_days",
    [_SHIPMENT, "day"],
    greatest=["last"],
    least=["first_at"],
)
STALLS = IncrementalAggregate(
    "shipment_stalls",
    [_SHIPMENT, "stalled_since", "location_code", "resumed_at"],
    gone_if="holds = 0",
)
# Counts never decrease, so the maximum for a window is also its latest value.
REGION_LOAD = IncrementalAggregate(
    "region_scan_load", ["window_start", "region"], greatest=["scans", "delivered"]
)


def _find_scan_gaps(daily_scans: DataFrame) -> DataFrame:
    """Return the stalls between scans, plus the open gap after the last scan of each in-transit shipment."""
    gaps = daily_scans.select(
        _SHIPMENT,
        col("last")[_TIME].alias("stalled_since"),
        "last.location_code",
        lead("first_at")
        .over(Window.partitionBy(_SHIPMENT).orderBy("day"))
        .alias("resumed_at"),
        col("last.movement_type").isin(*FINAL_MOVEMENTS).alias("is_final"),
    )
    exceeds_threshold = (
        micros_between("stalled_since", "resumed_at") > STALL_AFTER_MICROS
    )
    is_open = expr("resumed_at IS NULL AND is_final IS NOT TRUE")
    return gaps.where(exceeds_threshold | is_open).selectExpr(*STALLS.key, "1 AS holds")


def update_stalls(transaction: Transaction, scans: DataFrame) -> None:
    """Update stalls from scans that may arrive out of order. A late scan can shorten, split or retract a stall.

    The stall threshold is longer than a day, so the state only needs the first and last scan per shipment and day,
    regardless of scan frequency.
    """
    scan_updates = scans.where(all_not_null(_SHIPMENT, _TIME)).select(
        _SHIPMENT,
        day_of(_TIME).alias("day"),
        col(_TIME).alias("first_at"),
        struct(_TIME, "movement_id", "movement_type", "location_code").alias("last"),
    )
    affected_keys = _SCAN_DAYS.add(transaction, scan_updates).select(_SHIPMENT)
    update_report_incrementally(
        transaction,
        STALLS,
        lambda snapshot, shipments: _find_scan_gaps(
            _SCAN_DAYS.read(snapshot, shipments)
        ),
        affected_keys,
    )


def stalls_as_of(stalls: DataFrame, as_of: datetime) -> DataFrame:
    """Return closed stalls, plus the open gaps that exceed the stall threshold at `as_of`.

    Open gaps are stored too, so they become stalls as time passes even if no new batch arrives.
    """
    is_overdue = micros_between("stalled_since", instant(as_of)) > STALL_AFTER_MICROS
    return stalls.where(all_not_null("resumed_at") | is_overdue)


def aggregate_region_load(
    scans: DataFrame, warehouses: DataFrame, pickup_points: DataFrame
) -> DataFrame:
    """Count scans and deliveries per region in 24-hour windows that slide every six hours.

    Accepts streaming and batch DataFrames. There is no watermark, so late scans are never dropped. The state is
    one small row per region and window.
    """
    locations = union_all(
        df.selectExpr(
            f"'{location_type}' AS location_type",
            f"{location_type}_code AS location_code",
            "region",
        )
        for location_type, df in {
            "warehouse": warehouses,
            "pickup_point": pickup_points,
        }.items()
    )
    return (
        scans.join(locations, ["location_type", "location_code"], "left")
        .groupBy(
            window(_TIME, "24 hours", "6 hours"),
            coalesce("region", lit("unknown")).alias("region"),
        )
        .agg(
            count("*").alias("scans"),
            count_if(col("movement_type") == "delivered").alias("delivered"),
        )
        .selectExpr("window.start AS window_start", "region", "scans", "delivered")
    )


def stream_stalled_shipments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACTED_AT,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of periods in which a shipment went more than 48 hours without a scan."""
    store = TableStore(spark, target)
    scans = stream_table(spark, data_dir, "shipment_movements", settings.max_files)
    projected_scans = scans.select(
        _SHIPMENT, _TIME, "movement_id", "movement_type", "location_code"
    )
    run_stream(STALLS.name, projected_scans, store, update_stalls, settings)
    return stalls_as_of(STALLS.read(store.snapshot()).drop("holds"), as_of)


def stream_region_scan_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Count scans by warehouse or pickup point region in sliding 24-hour windows."""
    store = TableStore(spark, target)
    scans = stream_table(spark, data_dir, "shipment_movements", settings.max_files)
    counts = aggregate_region_load(
        scans, *read_tables(spark, data_dir, "warehouses", "pickup_points")
    )
    run_stream(
        REGION_LOAD.name, counts, store, REGION_LOAD.add, settings, output_mode="update"
    )
    return REGION_LOAD.read(store.snapshot())
