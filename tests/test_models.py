"""Tests for the ML models on holdout data and edge cases."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from tests.support.compare import as_tuples, assert_same_rows
from tests.support.dataset import group_by_key
from tidevault.ml.delays import delivery_delay_model, predict_late_deliveries
from tidevault.ml.demand import demand_forecast, forecast_demand
from tidevault.ml.recommendations import PRIOR_PURCHASES, product_recommendations
from tidevault.ml.repeat_purchases import (
    predict_repeat_purchases,
    repeat_purchase_model,
)
from tidevault.ml.segments import customer_segments, with_segments
from tidevault.sources.tables import read_table

CUTOFF = datetime(2025, 4, 1)
# Only this dataset has enough rows to measure accuracy.
EVALUATION_SCALE = "sf0.1"

pytestmark = pytest.mark.also_on(EVALUATION_SCALE)


def roc_auc(result, label_column, probability_column):
    labeled_pdf = result.to_pandas().dropna(subset=label_column)
    is_positive = labeled_pdf[label_column].astype(bool)
    return (
        labeled_pdf[probability_column].rank()[is_positive].mean()
        - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def enrich_order_items(data):
    orders = {
        row["order_external_id"]: row
        for row in data.rows("shop_orders", "order_external_id", "order_date")
    }
    category_by_sku = {
        row["product_sku"]: row["category"]
        for row in data.rows("products", "product_sku")
    }
    return [
        orders[item["order_external_id"]]
        | item
        | {"category": category_by_sku.get(item["product_sku"])}
        for item in data.rows("order_items")
        if item["order_external_id"] in orders
    ]


@pytest.mark.parametrize("job", [delivery_delay_model])
def test_late_shipments_get_higher_probabilities(job, tables, data, result):
    expected = [
        (
            row["shipment_id"],
            (delivered_at := row["actual_delivery_date"])
            and delivered_at.date() > estimated_delivery.date(),
        )
        for row in data.rows("shipments", "dispatched_date")
        if (estimated_delivery := row["estimated_delivery_date"])
        and row["dispatched_date"] >= CUTOFF
    ]
    assert_same_rows(as_tuples(result.drop(["late_probability"])), expected)
    assert all(
        0 <= probability <= 1 for probability in result["late_probability"].to_pylist()
    )
    assert (
        tables != EVALUATION_SCALE
        or roc_auc(result, "was_late", "late_probability") >= 0.82
    )


@pytest.mark.parametrize("job", [repeat_purchase_model])
def test_returning_customers_get_higher_probabilities(job, tables, data, result):
    orders = data.rows("shop_orders", "user_external_id", "order_date")
    past_order_counts = Counter(
        row["user_external_id"] for row in orders if row["order_date"] < CUTOFF
    )
    holdout_buyers = {
        row["user_external_id"]
        for row in orders
        if CUTOFF <= row["order_date"] < datetime(2025, 7, 1)
    }
    assert_same_rows(
        as_tuples(result.drop(["repeat_probability"])),
        ((u, n, u in holdout_buyers) for u, n in past_order_counts.items()),
    )
    assert all(
        0 <= probability <= 1
        for probability in result["repeat_probability"].to_pylist()
    )
    assert (
        tables != EVALUATION_SCALE
        or roc_auc(result, "ordered_again", "repeat_probability") >= 0.68
    )


@pytest.mark.parametrize("job", [demand_forecast])
def test_forecast_beats_seasonal_naive_baseline(job, tables, data, result):
    demand, start_date = Counter(), date(2025, 5, 1)
    for item in enrich_order_items(data):
        category = "unknown" if item["category"] is None else item["category"]
        demand[category, (item["order_date"].date() - start_date).days] += max(
            item["quantity"] or 0, 0
        )
    forecast_keys = [
        (category, day)
        for category in {name for name, day in +demand if day < 0}
        for day in range(28)
    ]
    expected = (
        (category, start_date + timedelta(day), demand[category, day])
        for category, day in forecast_keys
    )
    assert_same_rows(as_tuples(result.drop(["forecast_qty"])), expected)
    assert all(
        0 <= forecast < math.inf for forecast in result["forecast_qty"].to_pylist()
    )
    naive_error = sum(
        abs(demand[category, day] - demand[category, day % 7 - 7])
        for category, day in forecast_keys
    )
    assert (
        tables != EVALUATION_SCALE
        or sum(abs(actual - forecast) for *_, actual, forecast in as_tuples(result))
        <= naive_error
    )


@pytest.mark.parametrize("job", [customer_segments])
def test_segments_have_low_within_cluster_variance(job, tables, data, result):
    end_date = date(2025, 7, 1)
    orders = [
        o
        for o in data.rows("shop_orders", "user_external_id", "order_date")
        if o["order_date"].date() < end_date
    ]
    expected = []
    for user, user_orders in group_by_key(
        orders, lambda order: order["user_external_id"]
    ).items():
        last_order_date = max(order["order_date"] for order in user_orders).date()
        expected.append(
            (
                user,
                (end_date - last_order_date).days,
                len(user_orders),
                sum(order["total_amount"] or 0 for order in user_orders),
            )
        )
    assert_same_rows(as_tuples(result.drop(["segment"])), expected)
    features = pd.DataFrame(
        (days, math.log(n), math.log1p(max(revenue, 0)))
        for _, days, n, revenue, _ in as_tuples(result)
    )
    segments = np.array(result["segment"])
    assert set(segments) == set(range(min(5, len(features.drop_duplicates()))))
    if len(features) >= 100:
        features = (features - features.mean()) / features.std(ddof=0)
        assert (
            (features - features.groupby(segments).transform("mean")) ** 2
        ).to_numpy().mean() <= 0.35


@pytest.mark.parametrize("job", [product_recommendations])
def test_recommendations_have_top_scores_and_beat_popularity_baseline(
    job, tables, data, result
):
    items = [
        item
        for item in enrich_order_items(data)
        if None not in (item["user_external_id"], item["product_sku"])
    ]
    category_by_sku = {item["product_sku"]: item["category"] or "" for item in items}
    train_purchases, holdout_purchases = {}, {}
    for item in items:
        split = train_purchases if item["order_date"] < CUTOFF else holdout_purchases
        split.setdefault(item["user_external_id"], set()).add(item["product_sku"])
    buyer_counts = Counter(sku for skus in train_purchases.values() for sku in skus)
    category_counts = Counter(map(category_by_sku.get, buyer_counts.elements()))
    total_purchases = buyer_counts.total()
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    recommendations_by_user = group_by_key(
        sorted(as_tuples(result)), lambda row: row[0]
    )
    assert recommendations_by_user.keys() <= train_purchases.keys()

    hits = baseline_hits = personalized_count = 0
    for user, skus in train_purchases.items():
        user_category_counts = Counter(map(category_by_sku.get, skus))
        weights = {
            name: user_category_counts[name] / count + PRIOR_PURCHASES / total_purchases
            for name, count in category_counts.items()
        }
        smoothed_count = len(skus) + PRIOR_PURCHASES
        scores = {
            sku: n * weights[category_by_sku[sku]] / smoothed_count
            for sku, n in buyer_counts.items()
            if sku not in skus
        }
        rows, top_scores = (
            recommendations_by_user.get(user, []),
            sorted(scores.values(), reverse=True)[:10],
        )
        assert [row[1] for row in rows] == list(range(1, len(top_scores) + 1))
        assert (
            [row[3] for row in rows]
            == pytest.approx(top_scores)
            == [scores[row[2]] for row in rows]
        )
        recommended_skus = {row[2] for row in rows}
        baseline_skus = set(islice((s for s in best_sellers if s not in skus), 10))
        assert len(recommended_skus) == len(rows)
        hits += bool(recommended_skus & holdout_purchases.get(user, set()))
        baseline_hits += bool(baseline_skus & holdout_purchases.get(user, set()))
        personalized_count += recommended_skus != baseline_skus
    assert tables != EVALUATION_SCALE or (
        hits >= baseline_hits and personalized_count >= len(train_purchases) / 4
    )


def test_delay_probabilities_have_no_target_leakage(spark, datasets):
    shipments_df = read_table(spark, datasets("sf0.01").folder, "shipments")
    is_before_cutoff = expr("dispatched_date < TIMESTAMP_NTZ '2025-04-01'")
    outcome_columns = (
        "status",
        "actual_delivery_date",
        "delivery_signature",
        "updated_at",
        "updated_by",
    )
    masked_df = shipments_df.withColumns(
        {name: when(is_before_cutoff, col(name)) for name in outcome_columns}
    )
    assert_same_rows(
        *(
            predict_late_deliveries(df, CUTOFF).drop("was_late").collect()
            for df in (shipments_df, masked_df)
        )
    )


def test_repeat_probabilities_ignore_orders_after_cutoff(spark, datasets):
    orders_df = read_table(spark, datasets("sf0.01").folder, "shop_orders")
    input_dfs = orders_df, orders_df.where("order_date < TIMESTAMP_NTZ '2025-04-01'")
    assert_same_rows(
        *(
            predict_repeat_purchases(df, CUTOFF.date()).drop("ordered_again").collect()
            for df in input_dfs
        )
    )


def test_forecast_extrapolates_trend_ignores_future_data_and_clips_at_zero(spark):
    history_df = spark.range(-70, 14).selectExpr(
        "DATE '2025-05-01' + int(id) AS day",
        "stack(2, 'rising', IF(id < 0, 100 + floor(id / 7), 999), 'falling', -floor(id / 7)) AS (category, units)",
    )
    forecast_df = (
        forecast_demand(history_df, date(2025, 5, 1), 14, slope_shrinkage=0)
        .where("day = DATE '2025-05-14'")
        .drop("day")
    )
    assert dict(forecast_df.collect()) == pytest.approx({"rising": 101, "falling": 0})


def test_forecast_uses_full_history_and_shrinks_trend_of_short_series(spark):
    history_df = spark.range(-700, 0).selectExpr(
        "DATE '2025-05-01' + int(id) AS day",
        "stack(3, 'flat', 10, 'boom', IF(id < -693, 100, 10), 'young', IF(id < -7, 10, 20)) AS (category, units)",
    )
    forecast_df = forecast_demand(
        history_df.where("category != 'young' OR day >= DATE '2025-04-17'"),
        date(2025, 5, 1),
        1,
    )
    units = dict(forecast_df.drop("day").collect())
    assert units["flat"] == pytest.approx(10) and units["boom"] != pytest.approx(
        10, abs=0.01
    )
    assert 15 < units["young"] < 20


def test_five_distinct_points_get_five_segments_despite_near_duplicates(spark):
    rfm_df = spark.range(300).selectExpr(
        "IF(id = 0, 900, 1) AS recency_days",
        "1 AS order_count",
        "1000000 + IF(id < 4, id, 0) AS revenue",
    )
    assert sorted(
        row.segment for row in with_segments(rfm_df).distinct().collect()
    ) == [0, 1, 2, 3, 4]


def test_remaining_delivery_time_is_clipped_to_given_bounds(spark, datasets):
    shipments_df = read_table(spark, datasets(EVALUATION_SCALE).folder, "shipments")
    wide_result, constant_result = (
        predict_late_deliveries(shipments_df, CUTOFF.date(), *day_bounds).toArrow()
        for day_bounds in [(-5.0, 30.0), (3.0, 3.0)]
    )
    assert sorted(wide_result["shipment_id"].to_pylist()) == sorted(
        constant_result["shipment_id"].to_pylist()
    )
    wide_auc, constant_auc = (
        roc_auc(result, "was_late", "late_probability")
        for result in (wide_result, constant_result)
    )
    assert wide_auc > constant_auc + 0.02
