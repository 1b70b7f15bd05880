"""Incremental cohort retention over a stream of orders that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from tidevault.marts.cohorts import aggregate_cohort_periods, aggregate_customer_months
from tidevault.sources.streams import stream_table
from tidevault.storage.store import TableStore, Transaction
from tidevault.streaming.runner import AVAILABLE_NOW, StreamSettings, run_stream
from tidevault.streaming.state import IncrementalAggregate, update_report_incrementally

_USER_KEY = ["user_external_id"]
_CUSTOMER_MONTHS = IncrementalAggregate(
    "cohort_retention_customer_months", [*_USER_KEY, "month"]
)
RETENTION = IncrementalAggregate(
    "cohort_retention", ["cohort_month", "period_num"], gone_if="active_users = 0"
)


def update_retention(transaction: Transaction, orders: DataFrame) -> None:
    """Retract the cohort contributions of the batch's customers and recompute them with the new orders.

    A late-arriving older order therefore moves its customer to the earlier cohort without leaving stale counts.
    """
    customer_months = aggregate_customer_months(orders).withColumn(
        "revenue", zeroifnull("revenue")
    )
    affected_users = _CUSTOMER_MONTHS.add(transaction, customer_months).select(
        _USER_KEY
    )
    update_report_incrementally(
        transaction,
        RETENTION,
        lambda snapshot, users: aggregate_cohort_periods(
            _CUSTOMER_MONTHS.read(snapshot, users)
        ),
        affected_users,
    )


def stream_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Update active users, orders and revenue per cohort and period as order files arrive."""
    store = TableStore(spark, target)
    orders = stream_table(spark, data_dir, "shop_orders", settings.max_files)
    run_stream(
        RETENTION.name,
        orders.select(*_USER_KEY, "order_date", "total_amount"),
        store,
        update_retention,
        settings,
    )
    return RETENTION.read(store.snapshot())
