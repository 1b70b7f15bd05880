"""The purchase mart: quantity, amount and average price per day, product and supplier, rebuilt from the vault."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tidevault.functions.numbers import MONEY_TOTAL_TYPE
from tidevault.functions.times import day_of, now
from tidevault.marts import MARTS
from tidevault.operators.parallel import run_all
from tidevault.operators.ranking import dense_ids
from tidevault.storage.scratch import materialize, scratch_scope
from tidevault.storage.store import Transaction
from tidevault.vault.loads import open_shop_vault
from tidevault.vault.reading import Vault

log = logging.getLogger(__name__)

PURCHASE_MART = "purchase_analytics"
RULE_VIOLATIONS = "purchase_analytics_violations"
VAULT_TABLES = (
    "hub_product",
    "link_order_product",
    "sat_order_details",
    "sat_order_item_details",
    "sat_product_details",
)
CATALOG_COLUMNS = ("product_sku", "product_name", "category", "brand")
_SNAPSHOT_COLUMNS = (
    "product_name_snapshot",
    "product_category_snapshot",
    "product_brand_snapshot",
)
# Aggregate expressions that count the rows violating each rule, per primary key.
_RULES = {
    "duplicate_key": "IF(count(*) > 1, count(*), 0)",
    "null_date": "count_if(purchase_date IS NULL)",
    "null_quantity": "count_if(purchase_qty IS NULL)",
    "null_amount": "count_if(total_purchase_amount IS NULL)",
    "zero_quantity": "count_if(purchase_qty = 0)",
}


def with_product_labels(lines_with_catalog: DataFrame) -> DataFrame:
    """Set `product_name`, `category` and `supplier_name` on order lines already joined to `CATALOG_COLUMNS`.

    Each label uses the order-time snapshot, falling back to the catalog value.
    """
    supplier_expr = "coalesce(nullif(product_brand_snapshot, ''), nullif(brand, ''), 'Unknown Supplier')"
    labels = {
        "product_name": coalesce(
            "product_name_snapshot", "product_name", "product_sku"
        ),
        "category": coalesce("product_category_snapshot", "category", lit("unknown")),
        "supplier_name": F.expr(supplier_expr),
    }
    return lines_with_catalog.withColumns(labels).drop("brand", *_SNAPSHOT_COLUMNS)


def aggregate_labelled_totals(
    order_lines: DataFrame, catalog: DataFrame, period: Column | str
) -> DataFrame:
    """Sum `quantity` and `total_price` per period and product snapshot, then apply `with_product_labels`.

    Pre-aggregating reduces a best-seller to about one row per period, which avoids skew in the catalog join.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("quantity", "total_price")]
    totals = order_lines.groupBy(period, "product_sku", *_SNAPSHOT_COLUMNS).agg(
        *sum_exprs
    )
    return with_product_labels(
        totals.join(catalog.select(*CATALOG_COLUMNS), "product_sku", "left")
    )


def build_daily_purchases(vault: Vault) -> DataFrame:
    """Build the mart rows without their IDs. Deleted rows are included, using the last image kept in the vault."""
    orders = vault.current("sat_order_details").select(
        "order_external_id", "order_date"
    )
    catalog = vault.read("hub_product").join(
        vault.current("sat_product_details"), "product_sku"
    )
    order_lines = (
        vault.read("link_order_product")
        .join(
            vault.current("sat_order_item_details"),
            ["order_external_id", "product_sku"],
        )
        .join(orders, "order_external_id")
    )
    return (
        aggregate_labelled_totals(
            order_lines, catalog, day_of("order_date").alias("purchase_date")
        )
        .groupBy(
            "purchase_date", "product_sku", "product_name", "category", "supplier_name"
        )
        .agg(
            F.sum("quantity").alias("purchase_qty"),
            F.sum("total_price").cast(MONEY_TOTAL_TYPE).alias("total_purchase_amount"),
            try_divide(F.sum("total_price").cast("double"), F.sum("quantity")).alias(
                "avg_unit_price"
            ),
        )
    )


def find_rule_violations(purchases: DataFrame) -> DataFrame:
    """Count the rows that violate the uniqueness, not-null or non-zero quantity rules, per mart key and rule."""
    primary_key = ["purchase_date", "product_sku", "supplier_name"]
    violation_counts = purchases.groupBy(*primary_key).agg(
        *(F.expr(expr).alias(rule) for rule, expr in _RULES.items())
    )
    return violation_counts.unpivot(
        primary_key, list(_RULES), "rule", "mart_rows"
    ).where("mart_rows > 0")


def refresh_purchase_mart(transaction: Transaction, vault: Vault) -> DataFrame:
    """Overwrite the whole mart and its rule violations table. Rows that violate a rule remain in the mart.

    `product_id` and `supplier_id` are ranks within one refresh; join on the SKU or supplier name across refreshes.
    """
    purchases = materialize(build_daily_purchases(vault))
    product_ids, supplier_ids, violations = run_all(
        transaction.spark,
        partial(dense_ids, purchases, "product_sku", "product_id"),
        partial(dense_ids, purchases, "supplier_name", "supplier_id"),
        partial(transaction.replace, RULE_VIOLATIONS, find_rule_violations(purchases)),
    )
    if not violations.isEmpty():
        log.warning(
            "some rows of %s break its rules; they are listed in %s",
            PURCHASE_MART,
            RULE_VIOLATIONS,
        )
    mart = (
        purchases.join(product_ids, "product_sku")
        .join(supplier_ids, "supplier_name")
        .select(
            "purchase_date",
            col("product_id").cast("int"),
            "product_sku",
            "product_name",
            "category",
            col("supplier_id").cast("int"),
            "supplier_name",
            "purchase_qty",
            "total_purchase_amount",
            "avg_unit_price",
            now().alias("loaded_at"),
        )
    )
    return transaction.replace(
        PURCHASE_MART, mart.sortWithinPartitions("purchase_date")
    )


def purchase_mart_refresh(
    spark: SparkSession, data_dir: str | None, target: str | None = None
) -> DataFrame:
    """Rebuild the purchase mart from the vault at `target`, after loading the CDC log from `data_dir` if given."""
    vault = open_shop_vault(spark, data_dir, target, VAULT_TABLES)
    with scratch_scope(spark), vault.store.area(MARTS).transaction() as transaction:
        return refresh_purchase_mart(transaction, vault).drop("loaded_at")


def dq_purchase_mart_rules(
    spark: SparkSession, data_dir: str | None, target: str | None = None
) -> DataFrame:
    """Report violations of the purchase mart's data quality rules without publishing the mart."""
    return find_rule_violations(
        build_daily_purchases(open_shop_vault(spark, data_dir, target, VAULT_TABLES))
    )
