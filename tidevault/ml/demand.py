"""Forecasts the daily purchased units of each category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from tidevault.functions.times import day_of
from tidevault.operators.rows import all_not_null, union_all
from tidevault.sources.tables import read_tables
from tidevault.storage.scratch import materialize

HORIZON_DAYS = 28
# Half-life of the exponential decay applied to weekly weights in the trend fit.
HALF_LIFE_WEEKS = 13.0
# Ridge penalty that shrinks the slope toward zero, stabilizing categories with little history.
SLOPE_SHRINKAGE = 20.0


def aggregate_daily_demand(
    items: DataFrame, orders: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Sum the `units` purchased per `category` and `day`, ignoring order lines without a positive quantity."""
    return (
        items.where("quantity > 0")
        .join(orders.where(all_not_null("order_date")), "order_external_id")
        .groupBy("product_sku", day_of("order_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .join(catalog.select("product_sku", "category"), "product_sku", "left")
        .groupBy(coalesce("category", lit("unknown")).alias("category"), "day")
        .agg(F.sum("units").alias("units"))
    )


def forecast_demand(
    history: DataFrame,
    first_day: date,
    days: int = HORIZON_DAYS,
    half_life_weeks: float = HALF_LIFE_WEEKS,
    slope_shrinkage: float = SLOPE_SHRINKAGE,
) -> DataFrame:
    """Compute `forecast_qty` per `category` and `day` from the `aggregate_daily_demand` rows before `first_day`.

    Fits a linear trend to each category's weekly totals, weighting recent weeks more heavily. Day-of-week
    seasonality is estimated across all categories because a single category is too noisy.
    """
    week_offset = floor(datediff("day", lit(first_day)) / 7)
    training_df = history.where(col("day") < lit(first_day)).withColumn(
        "week", week_offset
    )
    zero_filled_weeks = (
        training_df.groupBy("category")
        .agg(F.min("week").alias("first_week"))
        .selectExpr(
            "category", "explode(sequence(first_week, -1)) AS week", "0L AS units"
        )
    )
    x = col("week").cast("double")
    y = col("units").cast("double")
    weight = F.pow(2.0, (x + 1) / half_life_weeks)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    regularized_var = (
        weighted_mean(x * x) - weighted_mean(x) ** 2 + slope_shrinkage / F.sum(weight)
    )
    slope = zeroifnull(
        try_divide(
            weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y), regularized_var
        )
    )
    trends = (
        union_all([training_df, zero_filled_weeks])
        .groupBy("category", "week")
        .agg(F.sum("units").alias("units"))
        .groupBy("category")
        .agg(
            slope.alias("slope"),
            (weighted_mean(y) - slope * weighted_mean(x)).alias("level"),
        )
    )
    weekly_units = greatest(col("level") + col("slope") * week_offset, lit(0.0))
    return (
        trends.withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("day", date_add(lit(first_day), "ahead"))
        .select(
            "category",
            "day",
            (weekly_units * _weekday_share(training_df)).alias("forecast_qty"),
        )
    )


def _weekday_share(demand: DataFrame) -> Column:
    """Return the share of weekly units sold on the weekday of `day`, with add-one smoothing."""
    units = dict(demand.groupBy(F.weekday("day")).agg(F.sum("units")).take(7))
    shares = [
        (units.get(weekday, 0) + 1) / (sum(units.values()) + 7) for weekday in range(7)
    ]
    return get(lit(shares), F.weekday("day"))


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 5, 1),
    days: int = HORIZON_DAYS,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return forecast and actual daily units for each category, starting at `first_day`."""
    demand = materialize(
        aggregate_daily_demand(
            *read_tables(spark, data_dir, "order_items", "shop_orders", "products")
        )
    )
    return (
        forecast_demand(demand, first_day, days, half_life_weeks)
        .join(demand, ["category", "day"], "left")
        .selectExpr(
            "category",
            "day AS forecast_date",
            "coalesce(units, 0) AS actual_qty",
            "forecast_qty",
        )
    )
