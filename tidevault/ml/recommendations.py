"""Recommends products that a customer hasn't bought yet, based on popularity and category affinity.

A customer's next purchase is modelled in two steps: choose a category from their purchase history, smoothed with
a global prior, then choose a product by its share of that category's buyers. The score is the joint probability.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, when

from tidevault.functions.times import instant
from tidevault.operators.ranking import top_n_per_key
from tidevault.operators.rows import all_not_null
from tidevault.operators.timeline import Timeline, position, total
from tidevault.sources.tables import read_tables
from tidevault.storage.scratch import materialize

LIST_SIZE = 10
# Pseudo-count for the global prior: it has the same weight as this many of the customer's own purchases.
PRIOR_PURCHASES = 8
_RANKS_PER_PAGE = 4096
_USER_KEY = "user_external_id"
# Each product belongs to two candidate pools (`shelf`): the global pool and its category's pool.
_CANDIDATE_POOLS_SQL = (
    "explode(array('shop', concat('category:', coalesce(category, '')))) AS shelf"
)


def get_past_purchases(
    items: DataFrame, orders: DataFrame, catalog: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct customer-product pairs ordered before `cutoff`, with each product's category."""
    return (
        items.where(all_not_null("product_sku"))
        .join(
            orders.where(
                all_not_null(_USER_KEY) & (col("order_date") < instant(cutoff))
            ),
            "order_external_id",
        )
        .select(_USER_KEY, "product_sku")
        .distinct()
        .join(catalog.select("product_sku", "category"), "product_sku", "left")
    )


def recommend(purchases: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Return each customer's exact top `size` unpurchased products without scoring the full catalog.

    Within a candidate pool, the score increases with popularity. If a customer has bought n products in a pool,
    only its top n + `size` need scoring, so the candidate count scales with purchases rather than catalog size.
    """
    purchases = materialize(purchases)
    prior_weight = PRIOR_PURCHASES / max(purchases.count(), 1)
    pool_purchases = purchases.selectExpr(
        _USER_KEY, "product_sku", _CANDIDATE_POOLS_SQL
    )
    popularity = materialize(
        pool_purchases.groupBy("shelf", "product_sku").agg(count("*").alias("buyers"))
    )
    ranked_products = materialize(
        Timeline.of(
            popularity.withColumn("rarity", -col("buyers")),
            ["shelf"],
            ["rarity", "product_sku"],
        )
        .scan(rank=position(), shelf_buyers=total(col("buyers")))
        .rows
    )
    # Generate ranks in pages to avoid a huge array for customers who have bought most of the catalog.
    candidate_ranks = (
        pool_purchases.groupBy(_USER_KEY, "shelf")
        .agg(count("*").alias("owned"))
        .join(
            purchases.groupBy(_USER_KEY).agg(count("*").alias("all_owned")), _USER_KEY
        )
        .selectExpr(
            "*", f"explode(sequence(1, owned + {size}, {_RANKS_PER_PAGE})) AS page"
        )
        .selectExpr(
            "*",
            f"explode(sequence(page, least(page + {_RANKS_PER_PAGE - 1}, owned + {size}))) AS rank",
        )
    )
    affinity_weight = when(
        col("shelf") != "shop", col("owned") / col("shelf_buyers")
    ).otherwise(0.0)
    score = (
        col("buyers")
        * (affinity_weight + prior_weight)
        / (col("all_owned") + PRIOR_PURCHASES)
    )
    # Every customer joins to the top global ranks, so broadcast that page to avoid join skew.
    is_global_top = expr(f"shelf = 'shop' AND rank <= {_RANKS_PER_PAGE}")
    join_keys = ["shelf", "rank"]
    candidates = (
        candidate_ranks.join(broadcast(ranked_products.where(is_global_top)), join_keys)
        .union(candidate_ranks.where(~is_global_top).join(ranked_products, join_keys))
        .groupBy(_USER_KEY, "product_sku")
        .agg(F.max(score).alias("score"))
        .join(purchases, [_USER_KEY, "product_sku"], "left_anti")
    )
    recommendations = top_n_per_key(
        candidates, [_USER_KEY], [desc("score"), "product_sku"], size
    )
    return recommendations.select(_USER_KEY, "position", "product_sku", "score")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 4, 1),
    size: int = LIST_SIZE,
) -> DataFrame:
    """Recommend unpurchased products to each customer based on purchases before `cutoff`."""
    items, orders, catalog = read_tables(
        spark, data_dir, "order_items", "shop_orders", "products"
    )
    return recommend(get_past_purchases(items, orders, catalog, cutoff), size)
