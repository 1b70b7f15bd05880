"""Test generic operators against brute-force results on skewed data and edge cases."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support.compare import assert_same_rows
from tests.support.dataset import group_by_key
from tidevault.operators.co_occurrence import find_frequent_pairs
from tidevault.operators.graph import connected_components, shortest_paths
from tidevault.operators.groups import (
    hash_range_bucket,
    with_group_totals,
    with_running_total,
)
from tidevault.operators.quantiles import summarize_distribution
from tidevault.operators.ranking import dense_ids
from tidevault.operators.salting import HotKeys
from tidevault.operators.timeline import (
    Timeline,
    next_row,
    last_non_null,
    position,
    previous_row,
    running_max,
    running_sum,
    total,
)


def test_split_timeline_matches_single_window(harsh_spark):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", None, str(n % 9)]), n, rng.choice([None, None, n % 5]))
        for n in range(400)
    ]
    value = col("value")
    timeline = Timeline.of(
        harsh_spark.createDataFrame(rows, "key string, time int, value int"),
        ["key"],
        ["time"],
    )
    assert timeline.is_cut
    scanned = timeline.scan(
        number=position(),
        before=previous_row("time"),
        after=next_row("time"),
        so_far=running_sum(value),
        highest=running_max(value),
        known=last_non_null(value, include_own=False),
        overall=total(col("time")),
    )
    expected = []
    for history in group_by_key(rows, lambda row: row[0]).values():
        times = [None, *((time,) for _, time, _ in history), None]
        for index, row in enumerate(history):
            preceding, inclusive = (
                [v for *_, v in history[:end] if v is not None]
                for end in (index, index + 1)
            )
            running = (
                sum(inclusive),
                max(inclusive, default=None),
                preceding[-1] if preceding else None,
            )
            expected.append(
                (
                    *row,
                    index + 1,
                    times[index],
                    times[index + 2],
                    *running,
                    sum(r[1] for r in history),
                )
            )
    assert_same_rows(scanned.rows.collect(), expected)


def test_timeline_distributes_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(600_000).selectExpr("IF(id % 2 = 0, -1, id % 1000) AS key", "id")
    numbered_df = Timeline.of(df, ["key"], ["id"]).scan(number=position()).rows
    tasks_df = (
        numbered_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("*"), F.max("number"))
    )
    _, row_counts, max_row_numbers = zip(*tasks_df.collect(), strict=True)
    assert max(max_row_numbers) == 300_000
    assert max(row_counts) < 100_000


def test_dense_ids_follow_code_point_order_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = ["", "😀", "￮", "é", *map(str, range(300))]
    df = session.createDataFrame([(value,) for value in values * 2], "name string")
    assert dict(dense_ids(df, "name", "id").collect()) == {
        value: n for n, value in enumerate(sorted(values), 1)
    }


def test_quantiles_are_exact_with_ties_and_nulls(harsh_spark):
    df = harsh_spark.range(210).selectExpr(
        "'all' AS key", "IF(id < 200, id DIV 2, NULL) AS value"
    )
    summary_df = summarize_distribution(
        df, ["key"], "value", {"median": Fraction(1, 2), "high": Fraction(901, 1000)}
    )
    assert summary_df.collect() == [("all", 200, 49.5, 49, 90)]


def test_connected_components_for_long_chain_star_and_pair(spark):
    edges = [
        *((n, n + 1) for n in range(150)),
        *((-1, -n) for n in range(1, 80)),
        (500, 501),
        (501, 500),
        (9000, 9000),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    components = [
        sorted(node for node, _ in rows)
        for rows in group_by_key(labels, lambda row: row.leader).values()
    ]
    assert sorted(components) == [list(range(-79, 0)), list(range(151)), [500, 501]]


def test_shortest_paths_minimize_cost_then_hops_and_handle_zero_cost_cycles(spark):
    edges = [
        ("a", "b", 1),
        ("b", "c", 1),
        ("a", "c", 2),
        ("c", "d", 0),
        ("d", "c", 0),
        ("a", "d", 9),
        ("x", "a", 1),
    ]
    edges_df = spark.createDataFrame(edges, "start string, end string, cost bigint")
    paths_df = shortest_paths(
        edges_df, spark.createDataFrame([("a",), ("alone",)], "origin string")
    )
    assert_same_rows(
        paths_df.collect(), [("a", "b", 1, 1), ("a", "c", 2, 1), ("a", "d", 2, 2)]
    )


@pytest.mark.parametrize("block_items", [3, 256])
def test_frequent_pairs_match_brute_force_counts(spark, block_items):
    rng = Random(2)
    baskets = [
        sorted(rng.sample(range(40), size)) for size in (40, 25, 25, *[1, 2, 3, 5] * 10)
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = spark.createDataFrame(basket_items, "basket int, item int")
    assert_same_rows(
        find_frequent_pairs(df, block_items).collect(),
        ((*pair, n) for pair, n in counts.items() if n > 1),
    )


def test_frequent_pairs_avoid_pair_explosion_for_large_basket(spark):
    large_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_df = spark.range(3).selectExpr("1L AS basket", "id AS item")
    assert_same_rows(
        find_frequent_pairs(large_df.union(small_df)).collect(),
        [(0, 1, 2), (0, 2, 2), (1, 2, 2)],
    )


def test_group_totals_match_single_window_and_distribute_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(6000).selectExpr(
        "IF(id % 2 = 0, -1, id % 101) AS key", "id", "xxhash64(id) AS draw"
    )
    totals_df = with_group_totals(df, ["key"], "id", total=(F.sum, "id"))
    result_df = with_running_total(
        totals_df,
        "before",
        "key",
        hash_range_bucket(df, col("draw")),
        ["draw"],
        col("id"),
    )
    window = Window.partitionBy("key")
    expected_df = df.select(
        "id",
        F.sum("id").over(window),
        F.sum("id").over(window.orderBy("draw")) - col("id"),
    )
    actual = result_df.select("id", "total", "before", spark_partition_id()).collect()
    assert_same_rows((row[:3] for row in actual), expected_df.collect())
    assert max(Counter(row[3] for row in actual).values()) < 800


@pytest.mark.parametrize("size", [0, 1, 9000])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, size):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    left_df = session.range(size).selectExpr(
        "nullif(IF(id % 3 = 0, 0, id), 7) AS key", "id"
    )
    right_df = (
        session.range(5000)
        .union(session.range(1, 9))
        .selectExpr("nullif(id, 8) AS key", "-id AS value")
    )
    hot_keys = HotKeys.of(left_df, "key")
    actual = (
        hot_keys.left_join(left_df, right_df, "id")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, left_df.join(right_df, "key", "left").collect())
    )
    assert [row.key for row in hot_keys.values.collect()] == ([0] if size > 1 else [])
    assert max(Counter(row.task for row in actual).values(), default=0) <= max(
        size / 12, 1
    )
