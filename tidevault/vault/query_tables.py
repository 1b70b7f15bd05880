"""Tables that speed up vault queries: current-state, point-in-time (PIT) and bridge tables.

The jobs read the vault at `target`. If `data_dir` is given, they first load the tables they need from its log.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lead, lit

from tidevault.functions.times import day_of, instant
from tidevault.model import Satellite, shop_model
from tidevault.operators.rows import all_not_null, union_all
from tidevault.vault.loads import open_shop_vault
from tidevault.vault.reading import Vault

# Maps each shipment satellite to the output alias of its `effective_from` and the attribute to include.
SHIPMENT_POINT_IN_TIME = {
    "sat_shipment_details": ("details_from", "status"),
    "sat_shipment_status_history": ("history_from", "new_status"),
    "sat_shipment_movements": ("movement_from", "location_code"),
}
BRIDGE_TABLES = (
    "sat_order_details",
    "link_order_user",
    "link_shipment_order",
    "link_shipment_warehouse",
    "link_shipment_pickup_point",
)


def get_current_state(vault: Vault, satellite: Satellite) -> DataFrame:
    """Return one row per parent with its current attributes. Deleted parents are flagged and keep their last values."""
    return vault.current(satellite.name).select(
        *satellite.parent.key_columns,
        *satellite.attribute_names,
        "is_deleted",
        col("effective_from").alias("current_since"),
        col("version").alias("versions"),
    )


def count_daily_by_attribute(versions: DataFrame, attribute: str) -> DataFrame:
    """Count parents per attribute value at the end of each day, up to the latest version's start date.

    Each version adds 1 at its start and subtracts 1 at its end, so only the running totals are forward-filled.
    Deleted parents are excluded. A zero count is reported only on the day the count drops to zero.
    """
    last_day = lit(versions.agg(F.max(day_of("effective_from"))).first()[0]).cast(
        "date"
    )
    end_of_day_versions = versions.where(
        ~col("is_deleted")
        & ~day_of("effective_from").eqNullSafe(day_of("effective_to"))
    )
    running_window = Window.partitionBy(attribute).orderBy("day")
    return (
        end_of_day_versions.selectExpr(
            f"`{attribute}`",
            "stack(2, effective_from, 1, effective_to, -1) AS (moment, step)",
        )
        .where(all_not_null("moment"))
        .groupBy(day_of("moment").alias("day"), attribute)
        .agg(F.sum("step").alias("net_change"))
        .where("net_change != 0")
        .withColumn("parents", F.sum("net_change").over(running_window))
        .withColumn(
            "steady_until", coalesce(lead("day").over(running_window) - 1, last_day)
        )
        .selectExpr(
            "*",
            "explode(sequence(0, IF(parents > 0, datediff(steady_until, day), 0))) AS later",
        )
        .selectExpr(
            "day + later AS day",
            f"`{attribute}`",
            "IF(later = 0, net_change, 0) AS net_change",
            "parents",
        )
    )


def build_point_in_time(
    vault: Vault,
    key_column: str,
    satellites: Mapping[str, tuple[str, str]],
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Return each satellite's effective version as of each snapshot date, for parents that have a version by then.

    Each version is exploded into the snapshots it covers, and one aggregation aligns the satellites. This avoids a
    range join, and a parent yields at most one row per satellite and snapshot regardless of its version count.
    """
    covered_snapshots = F.filter(
        array(*map(instant, snapshot_dates)),
        lambda ts: (col("effective_from") <= ts)
        & (col("is_current") | (ts < col("effective_to"))),
    )
    effective_versions = union_all(
        vault.read(name).select(
            explode(covered_snapshots).alias("snapshot_ts"),
            key_column,
            col("effective_from").alias(start_column),
            attribute,
        )
        for name, (start_column, attribute) in satellites.items()
    )
    start_columns, attributes = zip(*satellites.values(), strict=True)
    return effective_versions.groupBy("snapshot_ts", key_column).agg(
        *(F.max(name).alias(name) for name in (*start_columns, *attributes))
    )


def build_order_bridge(vault: Vault) -> DataFrame:
    """Join each order that has details to its users, its shipments, and their warehouses and pickup points."""

    def read_link(name: str, *columns: str) -> DataFrame:
        return vault.read(name).select(*columns)

    order_key = "order_external_id"
    shipment_key = "shipment_external_id"
    shipment_routes = (
        read_link("link_shipment_order", order_key, shipment_key)
        .join(
            read_link("link_shipment_warehouse", shipment_key, "warehouse_code"),
            shipment_key,
            "left",
        )
        .join(
            read_link("link_shipment_pickup_point", shipment_key, "pickup_point_code"),
            shipment_key,
            "left",
        )
    )
    order_users = (
        vault.current("sat_order_details")
        .select(order_key)
        .join(
            read_link("link_order_user", order_key, "user_external_id"),
            order_key,
            "left",
        )
    )
    # AQE can split a skewed order's shipments in an inner join, but not on the right side of a left join.
    unshipped_orders = order_users.join(
        read_link("link_shipment_order", order_key).distinct(), order_key, "left_anti"
    )
    return union_all([order_users.join(shipment_routes, order_key), unshipped_orders])


def sat_current_state(
    spark: SparkSession, data_dir: str | None, target: str | None = None
) -> DataFrame:
    """Read every user's current state from the users satellite, with deleted accounts flagged."""
    satellite = shop_model().target("sat_user_details")
    return get_current_state(
        open_shop_vault(spark, data_dir, target, [satellite.name]), satellite
    )


def order_backlog_daily(
    spark: SparkSession, data_dir: str | None, target: str | None = None
) -> DataFrame:
    """Count the orders in each status at the end of each day, which requires the vault's version history."""
    versions = open_shop_vault(spark, data_dir, target, ["sat_order_details"]).read(
        "sat_order_details"
    )
    return count_daily_by_attribute(versions, "status").withColumnRenamed(
        "parents", "orders"
    )


def vault_point_in_time(
    spark: SparkSession,
    data_dir: str | None,
    target: str | None = None,
    first_day: date = date(2025, 5, 5),
    weeks: int = 13,
) -> DataFrame:
    """Write a point-in-time table that aligns each shipment's three satellites at weekly snapshots."""
    vault = open_shop_vault(spark, data_dir, target, list(SHIPMENT_POINT_IN_TIME))
    snapshot_dates = [first_day + timedelta(weeks=week) for week in range(weeks)]
    pit_rows = build_point_in_time(
        vault, "shipment_external_id", SHIPMENT_POINT_IN_TIME, snapshot_dates
    )
    return vault.store.publish("pit_shipment", pit_rows)


def vault_order_bridge(
    spark: SparkSession, data_dir: str | None, target: str | None = None
) -> DataFrame:
    """Write the bridge table from orders to users, shipments, warehouses and pickup points."""
    vault = open_shop_vault(spark, data_dir, target, BRIDGE_TABLES)
    return vault.store.publish("bridge_order", build_order_bridge(vault))
