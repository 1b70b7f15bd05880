"""Nightly pipeline that loads the raw log through staging and the vault into both marts."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, zeroifnull

from tidevault.cdc.staging import stage_messages
from tidevault.functions.times import DateRange
from tidevault.marts import MARTS
from tidevault.marts.deliveries import DELIVERY_MART, load_delivery_mart
from tidevault.marts.purchases import PURCHASE_MART, refresh_purchase_mart
from tidevault.model import shop_model
from tidevault.operators.parallel import run_all
from tidevault.sources.tables import read_log
from tidevault.storage.lease import single_run
from tidevault.storage.scratch import scratch_scope
from tidevault.storage.store import Snapshot, TableStore, Transaction
from tidevault.vault.loader import load_staged
from tidevault.vault.reading import Vault

log = logging.getLogger(__name__)

RETRIES = 2
RETRY_DELAY_SECONDS = 10.0

Stage = Callable[[Transaction], object]


def run_stages(
    store: TableStore, stages: Mapping[str, Stage], retry_delay_seconds: float
) -> None:
    """Run and commit the stages sequentially, retrying on failure. Does not start if another run is active.

    A failed attempt publishes nothing, and earlier stages stay committed for the next run.
    """
    with single_run(store, "warehouse"):
        for name, stage in stages.items():
            for retries_left in range(RETRIES, -1, -1):
                try:
                    with store.transaction() as transaction:
                        stage(transaction)
                    break
                except Exception:
                    if not retries_left:
                        raise
                    log.exception(
                        "stage %s failed; trying again in %s seconds",
                        name,
                        retry_delay_seconds,
                    )
                    time.sleep(retry_delay_seconds)
            log.info("stage %s is committed", name)


def load_marts(tables: Snapshot, delivery_days: DateRange | None = None) -> None:
    """Load both marts from one snapshot of the shop's vault in a single transaction, to keep them consistent."""
    vault = Vault(tables, shop_model())
    with scratch_scope(tables.spark), tables.store.area(
        MARTS
    ).transaction() as transaction:
        load_deliveries = partial(load_delivery_mart, transaction, vault, delivery_days)
        run_all(
            tables.spark,
            partial(refresh_purchase_mart, transaction, vault),
            load_deliveries,
        )


def compute_control_totals(tables: Snapshot) -> DataFrame:
    """Compute purchased product count, quantity and amount, and delivery warehouse count, per business date."""
    purchases_df = (
        tables.read(PURCHASE_MART)
        .groupBy(col("purchase_date").alias("business_date"))
        .agg(
            count_distinct("product_sku").alias("products"),
            F.sum("purchase_qty").alias("purchase_qty"),
            F.sum("total_purchase_amount").alias("purchase_amount"),
        )
        .where("business_date IS NOT NULL")
    )
    deliveries_df = (
        tables.read(DELIVERY_MART)
        .groupBy("shipment_date")
        .count()
        .toDF("business_date", "warehouses")
    )
    totals_df = purchases_df.join(deliveries_df, "business_date", "full")
    return totals_df.withColumns(
        {name: zeroifnull(name) for name in totals_df.drop("business_date").columns}
    )


def warehouse_end_to_end(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Load staging, the vault and both marts, and return daily control totals. Safe to rerun after any interruption."""
    model = shop_model()
    store = TableStore(spark, target)
    stages = {
        "staging": partial(
            stage_messages, messages=read_log(spark, data_dir), topics=model.topics
        ),
        "vault": partial(load_staged, model=model),
        "marts": load_marts,
    }
    run_stages(store, stages, retry_delay_seconds)
    return compute_control_totals(store.area(MARTS).snapshot())
