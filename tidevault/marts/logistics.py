"""Logistics reports built from shipment scans: routes, the transport network and pickup point occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tidevault.functions.geo import great_circle_km
from tidevault.functions.numbers import sum_or_zero
from tidevault.functions.times import SECOND, day_of, micros_between
from tidevault.operators.graph import shortest_paths
from tidevault.operators.rows import all_not_null
from tidevault.operators.timeline import (
    Timeline,
    last_non_null,
    previous_row,
    running_sum,
)
from tidevault.sources.tables import read_table, read_tables
from tidevault.storage.scratch import materialize

# Terminal movement types, after which a shipment has no further scans.
FINAL_MOVEMENTS = ("delivered", "returned")
_SHIPMENT = "shipment_external_id"
_TIME = "movement_datetime"


def _build_shipment_timeline(scans: DataFrame) -> Timeline:
    return Timeline.of(
        scans.where(all_not_null(_SHIPMENT, _TIME)), [_SHIPMENT], [_TIME, "movement_id"]
    )


def summarize_routes(scans: DataFrame) -> DataFrame:
    """Return each shipment's route, total distance between known positions and longest gap between scans."""
    coordinates = struct(
        *(col(name).cast("double").alias(name) for name in ("latitude", "longitude"))
    )
    scans_with_position = scans.withColumn(
        "position", when(all_not_null("latitude", "longitude"), coordinates)
    )
    timeline = _build_shipment_timeline(scans_with_position).scan(
        before=previous_row(_TIME),
        last_position=last_non_null(col("position"), include_own=False),
        last_code=last_non_null(col("location_code"), include_own=False),
    )
    # Collect only scans where the location changes, so the aggregation buffer is bounded by the route length.
    is_new_stop = all_not_null("location_code") & ~col("location_code").eqNullSafe(
        col("last_code")
    )
    stops = collect_list(
        when(is_new_stop, struct(_TIME, "movement_id", "location_code"))
    )
    return timeline.rows.groupBy(_SHIPMENT).agg(
        count("*").alias("scans"),
        sort_array(stops)["location_code"].alias("route"),
        F.min(_TIME).alias("first_scan"),
        F.max(_TIME).alias("last_scan"),
        (zeroifnull(F.max(micros_between(f"before.{_TIME}", _TIME))) / SECOND).alias(
            "longest_gap_seconds"
        ),
        sum_or_zero(great_circle_km(col("last_position"), col("position"))).alias(
            "distance_km"
        ),
    )


def build_network_legs(scans: DataFrame) -> DataFrame:
    """Return the directed legs that shipments have travelled, with their mean duration in whole seconds as `cost`."""
    return (
        _build_shipment_timeline(scans.where(all_not_null("location_code")))
        .scan(before=previous_row("location_code", _TIME))
        .rows.where("before.location_code != location_code")
        .withColumn("micros", micros_between(f"before.{_TIME}", _TIME))
        .groupBy(
            col("before.location_code").alias("start"),
            col("location_code").alias("end"),
        )
        .agg(expr(f"sum(micros DIV {SECOND}) DIV count(*)").alias("cost"))
    )


def compute_pickup_stays(scans: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute each shipment's stay at a pickup point, from first arrival to the next delivery or return."""
    stay_keys = [_SHIPMENT, "location_code"]
    pickup_scans = scans.where(
        (col("location_type") == "pickup_point") & all_not_null(*stay_keys, _TIME)
    )
    arrivals = materialize(
        pickup_scans.where("movement_type = 'arrived'")
        .groupBy(*stay_keys)
        .agg(F.min(_TIME).alias("start"))
    )
    departures = (
        pickup_scans.where(col("movement_type").isin(*FINAL_MOVEMENTS))
        .join(arrivals, stay_keys)
        .where(col(_TIME) >= col("start"))
        .groupBy(*stay_keys)
        .agg(F.min(_TIME).alias("end"))
    )
    return (
        arrivals.join(departures, stay_keys, "left")
        .join(shipments.select(_SHIPMENT, "package_count"), _SHIPMENT, "left")
        .selectExpr(
            "location_code AS pickup_point_code",
            "start",
            "end",
            "coalesce(package_count, 1L) AS packages",
        )
    )


def compute_daily_peak_occupancy(
    stays: DataFrame, pickup_points: DataFrame
) -> DataFrame:
    """Compare each pickup point's peak package count with its capacity, for each day with an arrival.

    Occupancy is a running sum over arrivals and departures, which avoids a self-join of the stays.
    """
    pickup_point_key = "pickup_point_code"
    occupancy_deltas = materialize(
        stays.selectExpr(
            pickup_point_key,
            "stack(2, start, packages, 1, end, -packages, 0) AS (moment, packages, arrivals)",
        )
        .where(all_not_null("moment"))
        .groupBy(pickup_point_key, "moment")
        .agg(F.sum("packages").alias("packages"), F.sum("arrivals").alias("arrivals"))
    )
    return (
        Timeline.of(occupancy_deltas, [pickup_point_key], ["moment"])
        .scan(held=running_sum(col("packages")))
        .rows.where("arrivals > 0")
        .groupBy(pickup_point_key, day_of("moment").alias("arrival_date"))
        .agg(F.sum("arrivals").alias("arrivals"), F.max("held").alias("peak_packages"))
        .join(
            pickup_points.selectExpr(
                pickup_point_key, "max_capacity_packages AS capacity"
            ),
            pickup_point_key,
            "left",
        )
        .withColumn("over_capacity", expr("(peak_packages > capacity) IS TRUE"))
    )


def shipment_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each shipment's route, with the distance travelled and the longest gap between scans."""
    return summarize_routes(read_table(spark, data_dir, "shipment_movements"))


def logistics_fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the transport network from scans and find the fastest route from each warehouse to each location."""
    scans, warehouses = read_tables(spark, data_dir, "shipment_movements", "warehouses")
    origins = warehouses.where(all_not_null("warehouse_code")).selectExpr(
        "warehouse_code AS origin"
    )
    return shortest_paths(build_network_legs(scans), origins).toDF(
        "warehouse_code", "location_code", "total_seconds", "legs"
    )


def pickup_point_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily peak number of packages held at each pickup point."""
    scans, shipments, pickup_points = read_tables(
        spark, data_dir, "shipment_movements", "shipments", "pickup_points"
    )
    return compute_daily_peak_occupancy(
        compute_pickup_stays(scans, shipments), pickup_points
    )
