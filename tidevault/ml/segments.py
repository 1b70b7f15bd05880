"""Clusters customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from tidevault.functions.numbers import money_sum
from tidevault.functions.times import day_of, instant
from tidevault.operators.rows import all_not_null
from tidevault.sources.tables import EXTRACTED_AT, read_table
from tidevault.storage.scratch import materialize

SEGMENTS = 5
_EXTRACT_DAY = EXTRACTED_AT.date()

Centroid = Sequence[float]


def compute_rfm_features(orders: DataFrame, day: date) -> DataFrame:
    """Compute each customer's days since last order, order count and revenue from orders before `day`."""
    return (
        orders.where(
            all_not_null("user_external_id") & (col("order_date") < instant(day))
        )
        .groupBy("user_external_id")
        .agg(
            datediff(lit(day), day_of(F.max("order_date"))).alias("recency_days"),
            count("*").alias("order_count"),
            money_sum("total_amount").alias("revenue"),
        )
    )


def with_segments(rfm_df: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Add a k-means `segment` to the output of `compute_rfm_features`, numbered by ascending revenue.

    Order count and revenue are log-transformed so that a few outliers don't dominate the clusters.
    """
    customers = materialize(rfm_df)
    features = [
        log1p(greatest("revenue", lit(0))),
        log("order_count"),
        col("recency_days"),
    ]
    stats = customers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", lit(0))
    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
    points = customers.withColumn("point", array(*scaled))
    model = KMeans(k=segments, seed=0, tol=0.01).fit(
        points.select(array_to_vector(col("point")).alias("features"))
    )
    centroids = _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], segments
    )
    return points.withColumn("segment", _nearest_centroid(centroids)["segment"]).drop(
        "point"
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct of the squared `distance` from `point` to its nearest centroid and that centroid's `segment`."""

    def squared_distance(centroid: Centroid) -> Column:
        return sum(
            (col("point")[dim] - value) ** 2 for dim, value in enumerate(centroid)
        )

    distances = [
        struct(
            squared_distance(centroid).alias("distance"), lit(segment).alias("segment")
        )
        for segment, centroid in enumerate(centroids)
    ]
    return array_min(array(*distances))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], segments: int
) -> list[Centroid]:
    """Reseed each empty cluster at the point farthest from its nearest centroid and return the sorted centroids."""
    while True:
        centroids = sorted(centroids)
        assigned = points.withColumn("nearest", _nearest_centroid(centroids)).select(
            "point", "nearest.*"
        )
        clusters = (
            assigned.groupBy("segment")
            .agg(F.max(struct("distance", "point")).alias("worst"))
            .take(segments)
        )
        farthest = max(row.worst for row in clusters)
        if len(clusters) == segments or farthest.distance == 0:
            return centroids
        centroids = [*(centroids[row.segment] for row in clusters), farthest.point]


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    day: date = _EXTRACT_DAY,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Cluster customers into segments based on their orders before `day`."""
    return with_segments(
        compute_rfm_features(read_table(spark, data_dir, "shop_orders"), day), segments
    )
