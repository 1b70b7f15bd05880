"""Finds item pairs that co-occur in multiple baskets, with exact counts and without a full self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from tidevault.storage.scratch import materialize

BLOCK_ITEMS = 256


def find_frequent_pairs(
    basket_items: DataFrame, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that occur in at least two baskets, with the basket count as `shared`.

    `basket_items` must contain distinct, non-null (`basket`, `item`) pairs and is read multiple times.

    Uses prefix filtering from set-similarity joins: each item's largest basket is excluded from the self-join.
    A qualifying pair still matches in every shared basket except possibly the largest, which one lookup checks.
    A huge basket therefore generates pairs only where it overlaps a larger one, and all of those pairs qualify.
    """
    basket_sizes = materialize(
        basket_items.groupBy("basket").agg(count("*").alias("size")).where("size > 1")
    )
    sized_items = basket_items.join(basket_sizes, "basket")
    largest_baskets = materialize(
        sized_items.groupBy("item").agg(
            F.max(struct("size", "basket")).alias("left_out")
        )
    )
    prefixes = materialize(
        sized_items.join(largest_baskets, "item").where("basket != left_out.basket")
    )

    # Salt large baskets into blocks to spread pair generation across tasks.
    num_blocks = f"(size DIV {block_items} + 1)"
    all_blocks = f"explode(sequence(0, {num_blocks} - 1))"
    item_block = f"pmod(xxhash64(item), {num_blocks})"
    left_df = prefixes.selectExpr(
        "basket", f"{all_blocks} AS block", "item AS item_a", "left_out AS a"
    )
    right_df = prefixes.selectExpr(
        "basket", f"{item_block} AS block", "item AS item_b", "left_out AS b"
    )
    candidates = (
        left_df.join(right_df, ["basket", "block"])
        .where("item_a < item_b")
        .selectExpr(
            "item_a",
            "item_b",
            "least(a, b).basket AS basket",
            "IF(a < b, item_b, item_a) AS item",
        )
        .groupBy("item_a", "item_b", "basket", "item")
        .agg(count("*").alias("met"))
    )
    return (
        candidates.join(
            basket_items.withColumn("missed", lit(1)), ["basket", "item"], "left"
        )
        .selectExpr("item_a", "item_b", "met + coalesce(missed, 0) AS shared")
        .where("shared > 1")
    )
