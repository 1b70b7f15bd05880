"""Data quality checks for the vault: integrity constraints and anomalies that the model doesn't prevent."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    max_by,
    sort_array,
    struct,
)

from tidevault.cdc.changes import parent_keys, get_valid_changes
from tidevault.cdc.decoding import attribute_columns, case_by_topic
from tidevault.cdc.messages import ARRIVAL_ORDER
from tidevault.functions.hashing import content_hash
from tidevault.model import Link, Model, Satellite, SourceTable, Target, shop_model
from tidevault.operators.rows import all_not_null, literal_rows, union_all
from tidevault.operators.timeline import Timeline, previous_row
from tidevault.quality.constraints import find_duplicate_keys, find_orphan_keys
from tidevault.sources.tables import read_log
from tidevault.storage.scratch import materialize
from tidevault.storage.store import TableStore
from tidevault.vault.reading import Vault
from tidevault.vault.source_systems import SOURCE_SYSTEM


def find_integrity_violations(
    tables: Mapping[str, DataFrame], model: Model
) -> DataFrame:
    """Return one row per vault table, violated rule and business key. Tables not in `tables` are skipped.

    - `duplicate_key`: a hub or link contains the key more than once.
    - `several_current`: a versioned satellite has more than one current row for the same parent and source.
    - `missing_<entity>`, `missing_link`, `missing_source`: a foreign key has no match in the referenced table.

    Composite link keys are concatenated with `|`.
    """

    def format_violations(
        table_name: str, rule: str, violations: DataFrame
    ) -> DataFrame:
        key_sql = ", ".join(
            f"`{column}`" for column in violations.drop("row_count").columns
        )
        return violations.selectExpr(
            f"'{table_name}' AS table_name",
            f"'{rule}' AS rule",
            f"concat_ws('|', {key_sql}) AS business_key",
            "row_count",
        )

    return union_all(
        format_violations(target.name, rule, violations)
        for target in model.targets
        if target.name in tables
        for rule, violations in _find_table_violations(tables, model, target)
    )


def _find_table_violations(
    tables: Mapping[str, DataFrame], model: Model, target: Target
) -> Iterator[tuple[str, DataFrame]]:
    df = tables[target.name]
    hub_or_link = target.parent if isinstance(target, Satellite) else target
    if hub_or_link is target:
        yield "duplicate_key", find_duplicate_keys(df, target.key_columns)
    elif not target.insert_only:
        source_columns = ["source_system_id"] if model.feeds(target)[1:] else []
        yield "several_current", find_duplicate_keys(
            df.where("is_current"), [*hub_or_link.key_columns, *source_columns]
        )
    parents = [(hub.entity, hub.name, hub.key_columns) for hub in hub_or_link.hubs]
    if isinstance(hub_or_link, Link):
        parents.append(("link", hub_or_link.name, hub_or_link.key_columns))
    for label, parent_name, key_columns in [
        *parents,
        ("source", SOURCE_SYSTEM, ["source_system_id"]),
    ]:
        if parent_name != target.name and parent_name in tables:
            yield f"missing_{label}", find_orphan_keys(
                df, key_columns, tables[parent_name].select(*key_columns).distinct()
            )


def find_link_cardinality_violations(messages: DataFrame, model: Model) -> DataFrame:
    """Return the driving keys that map to multiple partner keys in a many-to-one link.

    A link is many-to-one if it connects a source table's own entity to one other entity through a foreign key column.
    """

    def build_key_pair_exprs(table: SourceTable) -> list[str]:
        return [
            f"""named_struct('link_name', '{link.name}', 'driving_key', CAST(`{table.parent.key.name}` AS STRING),
                             'partner', CAST(`{partner.key.name}` AS STRING))"""
            for link in table.links
            if len(link.hubs) == 2 and table.parent in link.hubs
            for partner in link.hubs
            if partner != table.parent
        ]

    exprs_by_table = {
        table: f"array({', '.join(build_key_pair_exprs(table))})"
        for table in model.tables
        if build_key_pair_exprs(table)
    }
    return (
        get_valid_changes(messages, Model(tuple(exprs_by_table)))
        .selectExpr(*ARRIVAL_ORDER, f"inline({case_by_topic(exprs_by_table)})")
        .where(all_not_null("driving_key", "partner"))
        .groupBy("link_name", "driving_key", "partner")
        .agg(F.max(struct(*ARRIVAL_ORDER)).alias("last_paired"))
        .groupBy("link_name", "driving_key")
        .agg(
            count("*").cast("int").alias("partner_count"),
            sort_array(collect_list("partner")).alias("partners"),
            max_by("partner", "last_paired").alias("latest_partner"),
        )
        .where("partner_count > 1")
    )


def count_repeated_content(messages: DataFrame, model: Model) -> DataFrame:
    """Count no-op changes and reversions to earlier content per source table, labeled by its first satellite."""
    parent_columns = ["topic", "parent"]
    attributes = dict.fromkeys(
        column for table in model.tables for column in attribute_columns(table)
    )
    changes = materialize(
        get_valid_changes(messages, model)
        .where("reason IS NULL")
        .select(
            *ARRIVAL_ORDER,
            parent_keys(model).alias("parent"),
            content_hash([*attributes, "is_deleted"]),
        )
        .toDF(*ARRIVAL_ORDER, "parent", "content")
        .distinct()
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("changes", "versions")]
    topic_stats = (
        Timeline.of(changes, parent_columns, ARRIVAL_ORDER)
        .scan(before=previous_row("content"))
        .rows.groupBy(*parent_columns, "content")
        .agg(
            count("*").alias("changes"),
            expr("count_if(NOT before.content <=> content) AS versions"),
        )
        .groupBy(*parent_columns)
        .agg(*sum_exprs, F.sum(col("versions") - 1).alias("repeats"))
        .groupBy("topic")
        .agg(
            F.sum("changes").alias("changes"),
            count("*").alias("parents"),
            F.sum("versions").alias("versions"),
            F.sum(col("changes") - col("versions")).alias("unchanged"),
            F.sum("repeats").alias("repeated_versions"),
            count_if(col("repeats") > 0).alias("parents_with_repeats"),
            F.max("versions").alias("max_versions"),
        )
    )
    tables_with_satellites = [table for table in model.tables if table.satellites]
    satellite_lookup = [
        {"topic": table.topic, "satellite": table.satellites[0].name}
        for table in tables_with_satellites
    ]
    return (
        literal_rows(messages.sparkSession, satellite_lookup)
        .join(topic_stats, "topic", "left")
        .fillna(0)
        .drop("topic")
    )


def check_vault(
    spark: SparkSession, target: str, model: Model | None = None
) -> DataFrame:
    """Check a stored vault for key uniqueness, referential integrity and one current version per parent."""
    vault = Vault(TableStore(spark, target).snapshot(), model or shop_model())
    table_names = vault.tables.tables.keys() & {
        SOURCE_SYSTEM,
        *(table.name for table in vault.model.targets),
    }
    return find_integrity_violations(
        {name: vault.read(name) for name in table_names}, vault.model
    )


def dq_link_cardinality(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Find cardinality violations in many-to-one links, which cause join fan-out in the delivery mart."""
    return find_link_cardinality_violations(
        read_log(spark, data_dir), model or shop_model()
    )


def dq_sat_content_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions per satellite that would violate a unique constraint on parent key and content."""
    return count_repeated_content(read_log(spark, data_dir), shop_model())
