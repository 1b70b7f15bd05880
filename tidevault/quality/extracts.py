"""Data quality checks on the extracts: the keys, references and amounts that the vault and the marts rely on."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tidevault.functions.numbers import MONEY_TOTAL_TYPE
from tidevault.operators.rows import all_not_null, last_per_key, left_join, union_all
from tidevault.operators.timeline import Timeline, previous_row
from tidevault.quality.constraints import (
    find_duplicate_keys,
    profile_nulls,
    find_orphan_keys,
)
from tidevault.sources.tables import SERIAL_IDS, read_table, read_tables


class UniqueRule(NamedTuple):
    """A uniqueness constraint on one or two columns, applied to the rows that match a condition."""

    name: str
    table: str
    key: tuple[str, ...]
    condition: str = "true"


class ForeignKey(NamedTuple):
    """A column that references a parent table's business key (its first column)."""

    table: str
    column: str
    parent: str


UNIQUE_RULES = (
    UniqueRule("order_line", "order_items", ("order_external_id", "product_sku")),
    UniqueRule(
        "order_status", "order_status_history", ("order_external_id", "new_status")
    ),
    UniqueRule("order_number", "shop_orders", ("order_number",)),
    UniqueRule("tracking_number", "shipments", ("tracking_number",)),
    UniqueRule("email", "shop_users", ("email",)),
    UniqueRule(
        "default_address", "user_addresses", ("user_external_id",), "is_default"
    ),
)
FOREIGN_KEYS = (
    ForeignKey("user_addresses", "user_external_id", "shop_users"),
    ForeignKey("shop_orders", "user_external_id", "shop_users"),
    ForeignKey("shop_orders", "delivery_address_external_id", "user_addresses"),
    ForeignKey("order_items", "order_external_id", "shop_orders"),
    ForeignKey("order_items", "product_sku", "products"),
    ForeignKey("order_status_history", "order_external_id", "shop_orders"),
    ForeignKey("shipments", "order_external_id", "shop_orders"),
    ForeignKey("shipments", "origin_warehouse_code", "warehouses"),
    ForeignKey("shipments", "destination_address_external_id", "user_addresses"),
    ForeignKey("shipments", "destination_pickup_point_code", "pickup_points"),
    ForeignKey("shipment_movements", "shipment_external_id", "shipments"),
)
MART_SOURCES = ("shop_orders", "order_items", "products", "shipments", "warehouses")
# Columns that the marts require to be non-null in every table that contains them.
REQUIRED_COLUMNS = (
    "order_external_id",
    "user_external_id",
    "shipment_external_id",
    "product_sku",
    "warehouse_code",
    "origin_warehouse_code",
    "order_date",
    "quantity",
    "total_price",
)
INITIAL_ORDER_STATUS = "new"
_ORDER_KEY = "order_external_id"


def find_inconsistent_totals(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return orders with no line items, a subtotal that differs from its lines, or a total that differs from its components."""
    line_totals_df = items_df.groupBy(_ORDER_KEY).agg(
        count("*").alias("line_count"), F.sum("total_price").alias("line_total")
    )
    numeric_columns = (
        "line_count",
        "line_total",
        "subtotal",
        "tax_amount",
        "shipping_cost",
        "discount_amount",
        "total_amount",
    )
    amount_exprs = {
        "line_total": "line_total",
        "subtotal_gap": "subtotal - line_total",
        "total_gap": "total_amount - (subtotal + tax_amount + shipping_cost - discount_amount)",
    }
    return (
        left_join(orders_df, _ORDER_KEY, line_totals_df)
        .withColumns({name: zeroifnull(name) for name in numeric_columns})
        .withColumns(
            {
                name: F.expr(expr).cast(MONEY_TOTAL_TYPE)
                for name, expr in amount_exprs.items()
            }
        )
        .where("line_count = 0 OR subtotal_gap != 0 OR total_gap != 0")
        .select("order_id", _ORDER_KEY, "line_count", *amount_exprs)
    )


def find_status_chain_violations(
    history_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return transitions that don't start from the previous status, and final ones that don't match the order's status."""
    order_by = ["changed_at", "history_id"]
    transitions_df = history_df.where(all_not_null(_ORDER_KEY, "changed_at")).select(
        _ORDER_KEY, *order_by, "old_status", "new_status"
    )
    lagged_df = (
        Timeline.of(transitions_df, [_ORDER_KEY], order_by)
        .scan(before=previous_row("new_status"))
        .rows
    )
    continuity_checks_df = lagged_df.selectExpr(
        "history_id",
        "'broken_chain' AS problem",
        _ORDER_KEY,
        f"IF(before IS NULL, '{INITIAL_ORDER_STATUS}', before.new_status) AS expected",
        "old_status AS found",
    )
    final_status_checks_df = (
        last_per_key(transitions_df, [_ORDER_KEY], order_by)
        .join(orders_df, _ORDER_KEY)
        .selectExpr(
            "history_id",
            "'stale_end' AS problem",
            _ORDER_KEY,
            "status AS expected",
            "new_status AS found",
        )
    )
    return union_all([continuity_checks_df, final_status_checks_df]).where(
        "NOT expected <=> found"
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that violate a uniqueness rule, such as the same product on two lines of an order."""

    def find_violations(rule: UniqueRule) -> DataFrame:
        df = read_table(spark, data_dir, rule.table).where(rule.condition)
        serial_id = SERIAL_IDS[rule.table]
        duplicates_df = find_duplicate_keys(
            df,
            rule.key,
            F.min(serial_id).alias("first_id"),
            F.max(serial_id).alias("last_id"),
        )
        renamed_df = duplicates_df.withColumnsRenamed(
            {name: f"key_{index}" for index, name in enumerate(rule.key, 1)}
        )
        return renamed_df.withColumn("rule", lit(rule.name))

    return union_all(map(find_violations, UNIQUE_RULES)).select(
        "rule", "key_1", "key_2", "row_count", "first_id", "last_id"
    )


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity within and across the three services, and report each orphan key."""

    def find_violations(foreign_key: ForeignKey) -> DataFrame:
        table, column, parent = foreign_key
        child_df, parent_df = read_tables(spark, data_dir, table, parent)
        parent_keys_df = parent_df.select(parent_df[0].alias(column))
        orphans_df = find_orphan_keys(
            child_df, [column], parent_keys_df, F.min(SERIAL_IDS[table])
        )
        renamed_df = orphans_df.toDF("missing_key", "child_rows", "first_child_id")
        return renamed_df.select(
            lit(table).alias("child_table"), lit(column).alias("child_column"), "*"
        )

    return union_all(map(find_violations, FOREIGN_KEYS))


def dq_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and empty strings in every column of the marts' source tables, and check not-null constraints."""
    return union_all(
        profile_nulls(read_table(spark, data_dir, name), REQUIRED_COLUMNS).select(
            lit(name).alias("table_name"), "*"
        )
        for name in MART_SOURCES
    )


def dq_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose header amounts are inconsistent with their line items or with each other."""
    return find_inconsistent_totals(
        *read_tables(spark, data_dir, "shop_orders", "order_items")
    )


def dq_status_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each order's status history is continuous and ends in its current status."""
    return find_status_chain_violations(
        *read_tables(spark, data_dir, "order_status_history", "shop_orders")
    )
