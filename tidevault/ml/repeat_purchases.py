"""Predicts which customers will order again, so churn can be addressed before it appears in cohort reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from tidevault.functions.times import day_of
from tidevault.ml.classifier import with_probability
from tidevault.operators.rows import all_not_null
from tidevault.sources.tables import read_table

HORIZON_MONTHS = 3
_RECENT_DAYS = 120
_FEATURES = ("frequency", "recent_frequency", "recency", "tenure")


def build_customer_features(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Build customer features from orders before `cutoff`, and the `ordered_again` label for the following horizon."""
    order_day = day_of("order_date")
    order_age_days = when(order_day < cutoff, datediff(cutoff, order_day))
    return (
        orders.where(
            all_not_null("user_external_id")
            & (order_day < add_months(cutoff, HORIZON_MONTHS))
        )
        .groupBy("user_external_id")
        .agg(
            count(order_age_days).alias("past_orders"),
            bool_or(order_day >= cutoff).alias("ordered_again"),
            log1p(count(order_age_days)).alias("frequency"),
            log1p(count_if(order_age_days <= _RECENT_DAYS)).alias("recent_frequency"),
            log1p(F.min(order_age_days)).alias("recency"),
            log1p(F.max(order_age_days)).alias("tenure"),
        )
        .where("past_orders > 0")
    )


def predict_repeat_purchases(orders: DataFrame, cutoff: date) -> DataFrame:
    """Score customers as of `cutoff` with a model trained on the preceding quarter, the latest with known labels."""
    training_df = build_customer_features(
        orders, add_months(lit(cutoff), -HORIZON_MONTHS)
    )
    scored = with_probability(
        build_customer_features(orders, lit(cutoff)),
        training_df,
        _FEATURES,
        "ordered_again",
    )
    return scored.selectExpr(
        "user_external_id",
        "past_orders",
        "ordered_again",
        "probability AS repeat_probability",
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 1)
) -> DataFrame:
    """Return each customer's probability of ordering in the quarter starting at `cutoff`, with the actual outcome."""
    return predict_repeat_purchases(read_table(spark, data_dir, "shop_orders"), cutoff)
