"""Retention and revenue of customer cohorts. A customer's cohort is the month of their first order.

The steps are written in SQL so that the report and its published view share one definition. Orders are
pre-aggregated to one row per customer and month, which limits skew from customers with many orders.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tidevault.functions.numbers import MONEY_TOTAL_TYPE, rounded_ratio
from tidevault.sources.tables import read_table

PERIODS = 6
VIEW_NAME = "cohort_analysis_view"


def _customer_months_sql(orders_relation: str) -> str:
    return f"""
        SELECT user_external_id, trunc(CAST(order_date AS DATE), 'month') AS month,
               count(*) AS order_count, CAST(sum(total_amount) AS {MONEY_TOTAL_TYPE}) AS revenue
        FROM {orders_relation}
        WHERE user_external_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY ALL"""


def _cohort_periods_sql(months_relation: str) -> str:
    return f"""
        SELECT cohort_month, 12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS period_num,
               count(*) AS active_users, sum(order_count) AS order_count, sum(revenue) AS revenue
        FROM (SELECT *, min(month) OVER (PARTITION BY user_external_id) AS cohort_month FROM {months_relation})
        WHERE month < add_months(cohort_month, {PERIODS})
        GROUP BY ALL"""


def _retention_sql(active_users_expr: str) -> str:
    return f"CAST({rounded_ratio(f'100 * {active_users_expr}', 'cohort_size')} AS decimal(5,2))"


def _report_sql(orders_relation: str) -> str:
    active_users = ", ".join(
        f"sum(IF(period_num = {period}, active_users, 0))" for period in range(PERIODS)
    )
    retention = ", ".join(
        f"{_retention_sql(f'active[{period}]')} AS period_{period}_pct"
        for period in range(PERIODS)
    )
    return f"""
        SELECT cohort_month, cohort_size, {retention}, revenue AS total_cohort_revenue,
               CAST({rounded_ratio("revenue", "cohort_size")} AS {MONEY_TOTAL_TYPE}) AS avg_revenue_per_customer
        FROM (SELECT cohort_month, max(active_users) AS cohort_size, array({active_users}) AS active, sum(revenue) AS revenue
              FROM ({_cohort_periods_sql(f"({_customer_months_sql(orders_relation)})")})
              GROUP BY cohort_month)
        ORDER BY cohort_month"""


def aggregate_customer_months(orders: DataFrame) -> DataFrame:
    """Aggregate `order_count` and `revenue` per customer and `month`, ignoring orders with a null customer or date."""
    return orders.sparkSession.sql(_customer_months_sql("{orders}"), orders=orders)


def aggregate_cohort_periods(customer_months: DataFrame) -> DataFrame:
    """Aggregate active users, orders and revenue per cohort and period, omitting periods without orders.

    Expects the output of `aggregate_customer_months`.
    """
    return customer_months.sparkSession.sql(
        _cohort_periods_sql("{months}"), months=customer_months
    )


def build_cohort_report(orders: DataFrame) -> DataFrame:
    """Return one row per cohort, oldest first, with its size, retention per period and revenue."""
    return orders.sparkSession.sql(_report_sql("{orders}"), orders=orders)


def build_period_report(orders: DataFrame) -> DataFrame:
    """Return one row per cohort and period with cumulative revenue, including periods without orders."""
    metrics_by_period = expr(
        "map_from_entries(collect_list((period_num, (active_users, revenue))))"
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("period_num")
    return (
        aggregate_cohort_periods(aggregate_customer_months(orders))
        .groupBy("cohort_month")
        .agg(metrics_by_period.alias("periods"))
        .selectExpr("*", f"explode(sequence(0, {PERIODS - 1})) AS period_num")
        .selectExpr(
            "cohort_month",
            "period_num",
            "periods[0].active_users AS cohort_size",
            "coalesce(periods[period_num].active_users, 0) AS active_users",
            f"{_retention_sql('active_users')} AS retention_pct",
            "periods[period_num].revenue AS period_revenue",
        )
        .withColumn(
            "cumulative_revenue",
            F.sum(coalesce("period_revenue", lit(0))).over(cumulative_window),
        )
    )


def publish_cohort_view(
    spark: SparkSession,
    orders_table: str,
    view: str = VIEW_NAME,
    temporary: bool = False,
) -> DataFrame:
    """Create or replace the cohort report as a view, which reflects new rows in the orders table.

    `orders_table` is a SQL table identifier: either a catalog table or parquet.`path`.
    """
    for identifier in (orders_table, view):
        if not re.fullmatch(r"(\w+|`[^`]+`)(\.(\w+|`[^`]+`))*", identifier):
            raise ValueError(f"{identifier!r} is not a table name")
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY VIEW' if temporary else 'VIEW'} {view} AS {_report_sql(orders_table)}"
    )
    return spark.table(view)


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report six-month retention and revenue for customer cohorts by month of first order."""
    return build_cohort_report(read_table(spark, data_dir, "shop_orders"))


def cohort_period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort's active users, retention and revenue for each of its first six months."""
    return build_period_report(read_table(spark, data_dir, "shop_orders"))
