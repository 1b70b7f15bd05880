"""Key lifecycle reports that insert-only hubs and links and arrival-ordered satellites cannot provide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    get,
    max_by,
    struct,
    when,
)

from tidevault.cdc.changes import get_change_history, parent_keys, get_valid_changes
from tidevault.cdc.decoding import case_by_topic
from tidevault.cdc.messages import ARRIVAL_ORDER, event_time, table_name
from tidevault.model import Hub, Model, SourceTable, shop_model
from tidevault.operators.groups import with_group_totals
from tidevault.operators.rows import all_not_null, semi_join
from tidevault.operators.timeline import (
    Timeline,
    next_row,
    position,
    previous_row,
    running_sum,
)
from tidevault.sources.tables import read_log
from tidevault.storage.scratch import materialize

RESTATED_ORDER_ATTRIBUTES = ("status", "payment_status", "total_amount")


def build_event_time_versions(
    messages: DataFrame, table: SourceTable, attributes: Sequence[str]
) -> DataFrame:
    """Version the given attributes by event time, so late and redelivered changes are ordered correctly."""
    key_columns = table.parent.key_columns
    changes = get_change_history(
        messages, table, "event_ts_ms", *attributes
    ).withColumn("valid_from", event_time())
    return (
        Timeline.of(changes, key_columns, ["valid_from", *ARRIVAL_ORDER])
        .changes_in("is_deleted", *attributes)
        .scan(version=position(), next=next_row("valid_from"))
        .rows.select(
            *key_columns,
            col("version").cast("int"),
            "valid_from",
            col("next.valid_from").alias("valid_to"),
            "is_deleted",
            *attributes,
        )
    )


def build_link_validity_periods(
    messages: DataFrame, table: SourceTable, foreign_key: str
) -> DataFrame:
    """Return the validity periods of each parent's `foreign_key` values. A delete or a null key ends a period."""
    key_columns = table.parent.key_columns
    changes = get_change_history(messages, table, foreign_key).withColumn(
        foreign_key, when(~col("is_deleted"), col(foreign_key))
    )
    return (
        Timeline.of(changes, key_columns, ARRIVAL_ORDER)
        .changes_in(foreign_key)
        .scan(
            spell=running_sum(all_not_null(foreign_key).cast("int")),
            next=next_row("kafka_ts"),
        )
        .rows.where(all_not_null(foreign_key))
        .select(
            *key_columns,
            col("spell").cast("int"),
            foreign_key,
            col("kafka_ts").alias("effective_from"),
            col("next.kafka_ts").alias("effective_to"),
            col("next").isNull().alias("is_current"),
        )
    )


def summarize_delete_history(messages: DataFrame, model: Model) -> DataFrame:
    """Return delete counts and times, current state and reinsert counts per table and parent that was ever deleted.

    `parent` is the array of the parent's business keys.
    """
    key_columns = ["topic", "parent"]
    changes = materialize(
        get_valid_changes(messages, model)
        .where("reason IS NULL")
        .select(*ARRIVAL_ORDER, "is_deleted", parent_keys(model).alias("parent"))
    )
    # Few parents are ever deleted, and only their changes need to be sorted.
    deleted_parent_changes = materialize(
        semi_join(changes, changes.where("is_deleted"), key_columns).distinct()
    )
    deleted_at = when(col("is_deleted"), col("kafka_ts"))
    return (
        Timeline.of(deleted_parent_changes, key_columns, ARRIVAL_ORDER)
        .scan(before=previous_row("is_deleted"))
        .rows.groupBy(*key_columns)
        .agg(
            count_if("is_deleted").alias("deletes"),
            F.min(deleted_at).alias("first_deleted_at"),
            F.max(deleted_at).alias("last_deleted_at"),
            max_by("is_deleted", struct(*ARRIVAL_ORDER)).alias("deleted_now"),
            count_if(col("before.is_deleted") & ~col("is_deleted")).alias("revivals"),
        )
    )


def find_stub_keys(messages: DataFrame, model: Model) -> DataFrame:
    """Find hub keys that other tables referenced before they appeared in their owning table, if they ever did.

    An entity's owning table is the first table in the model that has the entity as its parent.
    """

    def get_owning_table(hub: Hub) -> SourceTable | None:
        return next((table for table in model.tables if table.parent == hub), None)

    def build_occurrences_sql(table: SourceTable) -> str:
        struct_exprs = [
            f"""named_struct('hub_name', '{key.hub.name}', 'business_key', CAST(`{key.hub.key.name}` AS STRING),
                             'describes', {get_owning_table(key.hub) == table})"""
            for key in table.keys
        ]
        return f"array({', '.join(struct_exprs)})"

    key_columns = ["hub_name", "business_key"]
    occurrences = materialize(
        get_valid_changes(messages, model)
        .selectExpr(
            f"struct({', '.join(ARRIVAL_ORDER)}) AS arrival",
            f"inline({case_by_topic({table: build_occurrences_sql(table) for table in model.tables})})",
        )
        .where(all_not_null("business_key"))
    )
    with_first_arrivals = with_group_totals(
        occurrences,
        key_columns,
        "arrival",
        referred=(F.min, expr("IF(describes, NULL, arrival)")),
        described=(F.min, expr("IF(describes, arrival, NULL)")),
    )
    early_references = with_first_arrivals.where(
        "arrival < described OR described IS NULL"
    )
    return (
        early_references.groupBy(
            *key_columns,
            col("referred.kafka_ts").alias("first_referenced_at"),
            "referred.topic",
            col("described.kafka_ts").alias("described_at"),
        )
        .agg(count_distinct("arrival").alias("early_references"))
        .select(
            *key_columns,
            "first_referenced_at",
            table_name().alias("referenced_by"),
            "described_at",
            "early_references",
        )
    )


def sat_event_time_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history of each order's status and total in event-time order."""
    return build_event_time_versions(
        read_log(spark, data_dir),
        shop_model().table("orders"),
        RESTATED_ORDER_ATTRIBUTES,
    )


def link_effectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each shipment-warehouse link, flagging the current warehouse."""
    return build_link_validity_periods(
        read_log(spark, data_dir), shop_model().table("shipments"), "warehouse_code"
    )


def vault_delete_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track source deletes across all satellites: which parents are currently deleted and which were reinserted."""
    history = summarize_delete_history(read_log(spark, data_dir), shop_model())
    return history.select(
        table_name().alias("source_table"),
        get("parent", 0).alias("parent_key"),
        get("parent", 1).alias("product_sku"),
        *history.drop("topic", "parent").columns,
    )


def hub_stub_report(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Report hub keys that were referenced before their details arrived, or whose details never arrived."""
    return find_stub_keys(read_log(spark, data_dir), model or shop_model())
