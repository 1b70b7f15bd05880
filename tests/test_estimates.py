"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from tests.support.compare import as_tuples
from tests.support.dataset import group_by_key
from tidevault.marts.sketches import (
    approx_distinct_customers,
    approx_processing_quantiles,
)
from tidevault.quality.key_spread import approx_hot_keys, find_heavy_hitters

pytestmark = pytest.mark.also_on("sf0.1")


def iter_dispatches(data, order_column):
    orders = data.rows("shop_orders", "order_external_id", order_column)
    values_by_order = {row["order_external_id"]: row[order_column] for row in orders}
    for row in data.rows("shipments", "origin_warehouse_code", "dispatched_date"):
        if row["order_external_id"] in values_by_order:
            yield row["origin_warehouse_code"], row["dispatched_date"], values_by_order[
                row["order_external_id"]
            ]


@pytest.mark.parametrize("job", [approx_distinct_customers])
def test_distinct_customer_estimates_are_within_tolerance_at_every_grain(
    job, data, result
):
    users_by_group = {}
    for warehouse_code, dispatched_at, user in iter_dispatches(
        data, "user_external_id"
    ):
        for period in {
            "day": dispatched_at.date(),
            "month": dispatched_at.date().replace(day=1),
            "all": None,
        }.items():
            users_by_group.setdefault((warehouse_code, *period), []).append(user)
    assert Counter(row[:4] for row in as_tuples(result)) == {
        (*key, len(users)): 1 for key, users in users_by_group.items()
    }
    for *key, _, estimate in as_tuples(result):
        exact = len(set(users_by_group[tuple(key)]))
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("job", [approx_processing_quantiles])
def test_quantile_rank_error_is_within_one_percent(job, data, result):
    groups = group_by_key(
        iter_dispatches(data, "order_date"),
        lambda row: (row[0], row[1].date().replace(day=1)),
    )
    assert Counter(row[:3] for row in as_tuples(result)) == {
        (*key, len(rows)): 1 for key, rows in groups.items()
    }
    for warehouse_code, month, row_count, *estimates in as_tuples(result):
        minutes = sorted(
            (dispatched_at - ordered_at) / timedelta(minutes=1)
            for _, dispatched_at, ordered_at in groups[warehouse_code, month]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * row_count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * row_count) + 1, row_count)
            assert minutes[min_rank - 1] <= estimate <= minutes[max_rank - 1]


@pytest.mark.parametrize("job", [approx_hot_keys])
def test_finds_all_hot_keys_and_excludes_infrequent_keys(job, data, result):
    log_rows = data.rows("cdc_messages", "key_bytes")
    counts_by_key_set = {
        "message_key": Counter(
            f"{row['topic']}|{row['key_bytes'].decode(errors='replace')}"
            for row in log_rows
        ),
        "product": Counter(
            row["product_sku"] for row in data.rows("order_items", "product_sku")
        ),
        "customer": Counter(
            row["user_external_id"]
            for row in data.rows("shop_orders", "user_external_id")
        ),
    }
    for key_set, counts in counts_by_key_set.items():
        hot_keys, expected_total = {
            row[1]: row[2:] for row in as_tuples(result) if row[0] == key_set
        }, counts.total()
        assert hot_keys.keys() >= {
            key for key, count in counts.items() if count >= 0.005 * expected_total
        }
        for key, (estimate, total) in hot_keys.items():
            assert (
                total == expected_total
                and counts[key] >= 0.004 * expected_total
                and abs(estimate - counts[key]) <= 0.001 * expected_total
            )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN 'hot' WHEN id % 260 = 1 THEN 'warm' ELSE string(id) END AS key_value"
    (heavy_hitter,) = find_heavy_hitters(
        spark.range(200_000).selectExpr("'ids' AS key_set", key_expr)
    ).collect()
    assert (
        heavy_hitter.key_value == "hot"
        and abs(heavy_hitter.estimated_rows - 1000) <= 100
    )
