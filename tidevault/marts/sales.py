"""Sales reports built from the order, order line and catalog extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    try_divide,
)

from tidevault.functions.numbers import money_sum, sum_or_zero
from tidevault.functions.times import truncate_to_month
from tidevault.marts.purchases import (
    CATALOG_COLUMNS,
    aggregate_labelled_totals,
    with_product_labels,
)
from tidevault.operators.co_occurrence import find_frequent_pairs
from tidevault.operators.ranking import top_n_per_key
from tidevault.operators.rows import all_not_null
from tidevault.operators.salting import HotKeys
from tidevault.sources.tables import read_table, read_tables
from tidevault.storage.scratch import materialize


def join_order_month(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's `month` to each order line, dropping lines without a product or a dated order."""
    order_months = orders.where(all_not_null("order_date")).select(
        "order_external_id", truncate_to_month("order_date").alias("month")
    )
    return order_items.where(all_not_null("product_sku")).join(
        order_months, "order_external_id"
    )


def _purchase_aggregates() -> list[Column]:
    return [
        sum_or_zero("quantity").alias("purchase_qty"),
        money_sum("total_price").alias("purchase_amount"),
    ]


def compute_sales_rollup(
    order_lines: DataFrame, catalog: DataFrame, hot_products: HotKeys
) -> DataFrame:
    """Roll up sales by month, category and supplier. `level` is the number of dimensions a row is grouped by.

    Distinct order counts are not additive and can't be pre-aggregated before the catalog join, so hot product
    keys are salted instead.
    """
    dimensions = ["month", "category", "supplier_name"]
    level = len(dimensions) - bit_count(grouping_id())
    return (
        with_product_labels(
            hot_products.left_join(
                order_lines, catalog.select(*CATALOG_COLUMNS), "order_external_id"
            )
        )
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            count_distinct("order_external_id").alias("order_count"),
            *_purchase_aggregates(),
        )
        .select("level", *dimensions, "order_count", "purchase_qty", "purchase_amount")
    )


def rank_best_sellers(
    order_lines: DataFrame, catalog: DataFrame, size: int
) -> DataFrame:
    """Return the top `size` products by purchase amount per month and category, with their share of the group total."""
    group_keys = ["month", "category"]
    product_totals = materialize(
        aggregate_labelled_totals(order_lines, catalog, "month")
        .groupBy(*group_keys, "product_sku")
        .agg(*_purchase_aggregates())
    )
    group_totals = product_totals.groupBy(*group_keys).agg(
        F.sum("purchase_amount").cast("double").alias("group_amount")
    )
    return (
        top_n_per_key(
            product_totals, group_keys, [desc("purchase_amount"), "product_sku"], size
        )
        .join(group_totals, group_keys)
        .withColumn("share", try_divide("purchase_amount", "group_amount"))
        .select(
            *group_keys,
            "position",
            "product_sku",
            "purchase_qty",
            "purchase_amount",
            "share",
        )
    )


def compute_product_affinity(order_items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders. A `lift` above 1 means more often than by chance."""
    order_lines = order_items.where(all_not_null("order_external_id", "product_sku"))
    basket_items = materialize(
        order_lines.selectExpr(
            "order_external_id AS basket", "product_sku AS item"
        ).distinct()
    )
    total_orders = basket_items.select("basket").distinct().count()
    product_order_counts = materialize(
        basket_items.groupBy("item").count().where("count > 1")
    )
    return (
        find_frequent_pairs(basket_items)
        .toDF("sku_a", "sku_b", "orders_both")
        .join(product_order_counts.toDF("sku_a", "orders_a"), "sku_a")
        .join(product_order_counts.toDF("sku_b", "orders_b"), "sku_b")
        .select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b")
        .withColumn(
            "lift",
            expr(
                f"double(orders_both) * {total_orders} / (double(orders_a) * orders_b)"
            ),
        )
    )


def purchase_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchase totals for dashboards by month, category and supplier, with subtotals at each level."""
    order_items, orders, catalog = read_tables(
        spark, data_dir, "order_items", "shop_orders", "products"
    )
    return compute_sales_rollup(
        join_order_month(order_items, orders),
        catalog,
        HotKeys.of(order_items, "product_sku"),
    )


def purchase_top_products(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """List the best-selling products for each month and category."""
    order_items, orders, catalog = read_tables(
        spark, data_dir, "order_items", "shop_orders", "products"
    )
    return rank_best_sellers(join_order_month(order_items, orders), catalog, size)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are ordered together, with their lift."""
    return compute_product_affinity(read_table(spark, data_dir, "order_items"))
