"""Predict at dispatch time whether a shipment will arrive after its estimated delivery date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayname, floor, greatest, least, lit, log

from tidevault.functions.times import DAY, day_of, instant, micros_between
from tidevault.ml.classifier import with_probability
from tidevault.operators.rows import all_not_null
from tidevault.sources.tables import read_table

SHORTEST_PROMISE_DAYS = -1.0
LONGEST_PROMISE_DAYS = 14.0


def predict_late_deliveries(
    shipments: DataFrame,
    cutoff: date,
    shortest_promise_days: float = SHORTEST_PROMISE_DAYS,
    longest_promise_days: float = LONGEST_PROMISE_DAYS,
) -> DataFrame:
    """Train on shipments delivered before `cutoff` and score those dispatched on or after it.

    All features are known at dispatch: time left until the end of the estimated delivery date, origin, destination
    type, weekday and package count. The time left is clipped to [`shortest_promise_days`, `longest_promise_days`]:
    values outside that range add no signal, and outliers from invalid dates must not distort the model.
    """
    deadline = (day_of("estimated_delivery_date") + 1).cast("timestamp_ntz")
    days_left = micros_between("dispatched_date", deadline) / DAY
    days_left = least(
        greatest(days_left, lit(shortest_promise_days)), lit(longest_promise_days)
    )
    features = {
        "days_left": days_left,
        "whole_days_left": floor(days_left).cast("string"),
        "origin": col("origin_warehouse_code"),
        "destination": col("destination_type"),
        "weekday": dayname(day_of("dispatched_date")),
        "size": log(greatest("package_count", lit(1))),
    }
    dataset = shipments.where(
        all_not_null("dispatched_date", "estimated_delivery_date")
    ).withColumns(
        {
            **features,
            "was_late": day_of("actual_delivery_date")
            > day_of("estimated_delivery_date"),
        }
    )
    training_data = dataset.where(col("actual_delivery_date") < instant(cutoff))
    in_scoring_set = col("dispatched_date") >= instant(cutoff)
    # Exclude scoring rows from training to prevent label leakage: an invalid row can show delivery before dispatch.
    predictions = with_probability(
        dataset.where(in_scoring_set),
        training_data.where(~in_scoring_set),
        list(features),
        "was_late",
    )
    return predictions.select(
        "shipment_id", "was_late", col("probability").alias("late_probability")
    )


def delivery_delay_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 4, 1),
    shortest_promise_days: float = SHORTEST_PROMISE_DAYS,
    longest_promise_days: float = LONGEST_PROMISE_DAYS,
) -> DataFrame:
    """Return the late-delivery probability of each shipment dispatched since `cutoff`, with the outcome if known."""
    shipments = read_table(spark, data_dir, "shipments")
    return predict_late_deliveries(
        shipments, cutoff, shortest_promise_days, longest_promise_days
    )
