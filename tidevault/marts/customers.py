"""The customer dimension, and identity resolution for accounts that belong to one person or household."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    regexp_replace,
    translate,
    trim,
    zeroifnull,
)

from tidevault.functions.numbers import money_sum
from tidevault.functions.times import truncate_to_month
from tidevault.operators.graph import connected_components
from tidevault.operators.groups import with_group_totals
from tidevault.operators.rows import left_join
from tidevault.sources.tables import read_table, read_tables
from tidevault.storage.store import TableStore

_USER_KEY = "user_external_id"


def build_customer_dimension(
    users: DataFrame, addresses: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per account. `city` comes from the latest default address, falling back to the latest address."""
    address_stats = addresses.groupBy(_USER_KEY).agg(
        count("*").alias("address_count"),
        expr("max_by(city, (is_default IS TRUE, address_id))").alias("city"),
    )
    payment_stats = orders.groupBy(_USER_KEY, "payment_method").agg(
        count("*").alias("orders"),
        F.sum("total_amount").alias("amount"),
        F.min("order_date").alias("first_at"),
        F.max("order_date").alias("last_at"),
    )
    top_payment_expr = "min_by(payment_method, (-orders, payment_method)) FILTER (WHERE payment_method IS NOT NULL)"
    lifetime_stats = payment_stats.groupBy(_USER_KEY).agg(
        F.sum("orders").alias("order_count"),
        money_sum("amount").alias("revenue"),
        truncate_to_month(F.min("first_at")).alias("cohort_month"),
        F.max("last_at").alias("last_order_at"),
        expr(top_payment_expr).alias("usual_payment"),
    )
    customers = left_join(
        users.select(_USER_KEY, "user_id", "status"),
        _USER_KEY,
        address_stats,
        lifetime_stats,
    ).drop(_USER_KEY)
    return customers.withColumns(
        {name: zeroifnull(name) for name in ("address_count", "order_count", "revenue")}
    )


def resolve_identities(users: DataFrame) -> DataFrame:
    """Assign each account to a group of accounts transitively linked by shared emails or phone numbers.

    Each account is linked only to the lowest `user_id` sharing each of its contacts, so a placeholder phone number
    shared by millions produces one edge per account rather than one per pair.
    """
    normalized_users = users.select(
        "user_id",
        translate(trim("email"), ascii_uppercase, ascii_lowercase).alias("email"),
        regexp_replace("phone", "[^0-9]", "").alias("phone"),
    )
    contacts = normalized_users.unpivot(
        "user_id", ["email", "phone"], "kind", "contact"
    ).where("contact != ''")
    edges = with_group_totals(
        contacts, ["kind", "contact"], "user_id", a=(F.min, "user_id")
    )
    components = connected_components(edges.selectExpr("a", "user_id AS b")).toDF(
        "user_id", "leader"
    )
    groups = with_group_totals(
        components,
        ["leader"],
        "user_id",
        lowest=(F.min, "user_id"),
        size=(F.sum, lit(1)),
    )
    return users.join(groups, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(lowest, user_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def customer_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the wide customer table for BI: account, primary city, cohort and lifetime order metrics."""
    customers = build_customer_dimension(
        *read_tables(spark, data_dir, "shop_users", "user_addresses", "shop_orders")
    )
    return TableStore(spark, target).publish("dim_customer", customers)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email or phone number, directly or transitively."""
    return resolve_identities(read_table(spark, data_dir, "shop_users"))
