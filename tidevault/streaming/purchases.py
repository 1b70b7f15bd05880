"""Daily purchase totals per product, maintained incrementally from the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tidevault.cdc.changes import decode_changes, select_table_rows
from tidevault.cdc.messages import ARRIVAL_ORDER
from tidevault.functions.numbers import MONEY_TOTAL_TYPE
from tidevault.model import shop_model
from tidevault.operators.parallel import for_each
from tidevault.operators.rows import all_not_null, union_all
from tidevault.storage.store import Snapshot, TableStore, Transaction
from tidevault.streaming.runner import AVAILABLE_NOW, StreamSettings, run_stream
from tidevault.streaming.state import IncrementalAggregate, update_report_incrementally

# Attributes stored in the state of each order and order line.
_ATTRIBUTES = {"orders": ["order_date"], "order_items": ["quantity", "total_price"]}
_ORDER_KEY = ["order_external_id"]
_GROUP_KEY = ["purchase_date", "product_sku"]
_STATE_TABLES = {
    "orders": IncrementalAggregate(
        "purchase_totals_orders", _ORDER_KEY, greatest=["latest"]
    ),
    "order_items": IncrementalAggregate(
        "purchase_totals_order_items", [*_ORDER_KEY, "product_sku"], greatest=["latest"]
    ),
}
TOTALS = IncrementalAggregate("purchase_totals", _GROUP_KEY, gone_if="lines = 0")


def _get_line_contributions(tables: Snapshot, orders: DataFrame | None) -> DataFrame:
    """Return each order line's contribution to the totals, limited to `orders` if given."""

    def read_active_rows(table_name: str) -> DataFrame:
        return (
            _STATE_TABLES[table_name]
            .read(tables, orders)
            .where("NOT latest.is_deleted")
        )

    dates = read_active_rows("orders").selectExpr(
        *_ORDER_KEY, "CAST(latest.order_date AS DATE) AS purchase_date"
    )
    return (
        read_active_rows("order_items")
        .join(dates.where("purchase_date IS NOT NULL"), _ORDER_KEY)
        .selectExpr(
            *_GROUP_KEY,
            "1L AS lines",
            "coalesce(latest.quantity, 0L) AS purchase_qty",
            f"CAST(coalesce(latest.total_price, 0) AS {MONEY_TOTAL_TYPE}) AS purchase_amount",
        )
    )


def update_totals(transaction: Transaction, batch: DataFrame) -> None:
    """Apply a batch to the order and order line state, then update the totals for the affected orders.

    State is only overwritten by a change that is later in arrival order, so redeliveries and lagging partitions
    do not affect the result.
    """
    model = shop_model().only(*_ATTRIBUTES)
    changes = decode_changes(batch, model)

    def update_state(table_name: str) -> DataFrame:
        table = model.table(table_name)
        key = table.parent.key_columns
        latest = struct(*ARRIVAL_ORDER, "is_deleted", *_ATTRIBUTES[table_name])
        updates = (
            select_table_rows(changes, table)
            .where(all_not_null(*key))
            .select(*key, latest.alias("latest"))
        )
        return _STATE_TABLES[table_name].add(transaction, updates).select(*_ORDER_KEY)

    update_report_incrementally(
        transaction,
        TOTALS,
        _get_line_contributions,
        union_all(for_each(transaction.spark, _ATTRIBUTES, update_state)),
    )


def stream_purchase_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily purchase totals per product, retracting the old values of updated or deleted order lines."""
    topics = shop_model().only(*_ATTRIBUTES).topics
    store = TableStore(spark, target)
    run_stream(
        TOTALS.name, settings.log(spark, source, topics), store, update_totals, settings
    )
    return TOTALS.read(store.snapshot())
