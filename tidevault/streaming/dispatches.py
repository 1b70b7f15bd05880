"""Join the order and shipment streams to report dispatches within a time window after their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from tidevault.cdc.changes import decode_changes, select_table_rows
from tidevault.functions.times import (
    HOUR,
    epoch_micros,
    micros_between,
    minutes_between,
    floor_timestamp,
)
from tidevault.model import shop_model
from tidevault.operators.parallel import for_each
from tidevault.operators.rows import all_not_null, filter_new_rows, union_all
from tidevault.storage.store import TableStore, Transaction
from tidevault.streaming.runner import AVAILABLE_NOW, StreamSettings, run_stream

MATCHES_TABLE = "order_dispatch_matches"
MATCH_WINDOW_MICROS = 72 * HOUR
# Columns stored as join state for each side, to match rows that arrive in later batches.
_FACT_COLUMNS = {
    "orders": ["order_external_id", "order_date"],
    "shipments": ["order_external_id", "shipment_external_id", "dispatched_date"],
}


def match_orders_to_dispatches(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Join each order's dates to its dispatches that fall within the match window.

    Timestamps are bucketed by the window length and the bucket is part of the join key. This limits fan-out for
    frequently updated orders: a dispatch is only compared with order dates in the same or the previous bucket.
    """

    def time_bucket(timestamp_column: str) -> Column:
        return epoch_micros(floor_timestamp(timestamp_column, MATCH_WINDOW_MICROS))

    candidate_buckets = explode(
        array(
            time_bucket("order_date"), time_bucket("order_date") + MATCH_WINDOW_MICROS
        )
    )
    return (
        orders.withColumn("slot", candidate_buckets)
        .join(
            shipments.withColumn("slot", time_bucket("dispatched_date")),
            ["order_external_id", "slot"],
        )
        .where(
            micros_between("order_date", "dispatched_date").between(
                0, MATCH_WINDOW_MICROS
            )
        )
        .withColumn(
            "processing_minutes", minutes_between("order_date", "dispatched_date")
        )
        .drop("slot")
    )


def match_batch(transaction: Transaction, batch: DataFrame) -> None:
    """Add a batch's new order dates and dispatches to the join state and append the resulting matches."""
    model = shop_model().only(*_FACT_COLUMNS)
    changes = decode_changes(batch, model).where("NOT is_deleted")
    previous_state = {
        side: transaction.read_if_exists(f"{MATCHES_TABLE}_{side}")
        for side in _FACT_COLUMNS
    }

    def append_join_state(side: str) -> DataFrame:
        columns = _FACT_COLUMNS[side]
        facts = (
            select_table_rows(changes, model.table(side))
            .where(all_not_null(*columns))
            .select(*columns)
            .distinct()
        )
        return transaction.append(
            f"{MATCHES_TABLE}_{side}",
            filter_new_rows(facts, previous_state[side], columns),
        )

    new_orders, new_shipments = for_each(
        transaction.spark, _FACT_COLUMNS, append_join_state
    )
    matches = [
        match_orders_to_dispatches(
            new_orders, union_all([new_shipments, previous_state["shipments"]])
        )
    ]
    if previous_state["orders"] is not None:
        matches.append(
            match_orders_to_dispatches(previous_state["orders"], new_shipments)
        )
    transaction.append(MATCHES_TABLE, union_all(matches))


def stream_order_dispatch_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Report each dispatch within 72 hours of its order exactly once, regardless of which side arrives first."""
    store = TableStore(spark, target)
    run_stream(
        MATCHES_TABLE,
        settings.log(spark, source, shop_model().only(*_FACT_COLUMNS).topics),
        store,
        match_batch,
        settings,
    )
    return store.read(MATCHES_TABLE)
