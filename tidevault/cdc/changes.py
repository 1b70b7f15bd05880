"""Decode CDC messages from all topics into typed changes in a single pass over the log.

A *change* is a message from one of the model's topics that has a row image. It is *valid* if all its keys and
attributes conform to their declared types. Its *parent* is the entity, or pair of entities, that it describes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tidevault.cdc.decoding import (
    ImageDecoder,
    attribute_columns,
    case_by_topic,
    presence_flag_columns,
)
from tidevault.cdc.messages import (
    ARRIVAL_ORDER,
    MESSAGE_ID_COLUMNS,
    event_time,
    in_topics,
    parse_messages,
)
from tidevault.cdc.raw_hashes import raw_hash_column, with_raw_hash
from tidevault.functions.sql_text import string_literal_list
from tidevault.model import Field, Model, Satellite, SourceTable, shop_model
from tidevault.operators.parallel import for_each
from tidevault.operators.rows import all_not_null, union_all
from tidevault.sources.tables import read_log
from tidevault.storage.scratch import materialize, scratch_scope
from tidevault.storage.store import TableStore

CHANGE_COLUMNS = (*ARRIVAL_ORDER, "op", "event_ts_ms", "is_deleted")


def parent_keys(model: Model) -> Column:
    """Return the business keys of a classified change's parent as an array of strings."""
    key_exprs = {
        table: f"array({', '.join(f'CAST(`{key}` AS STRING)' for key in table.parent.key_columns)})"
        for table in model.tables
    }
    return expr(case_by_topic(key_exprs))


def decoded_columns(
    model: Model, satellites: Iterable[Satellite] | None = None
) -> list[str]:
    """Return the `classify_messages` columns needed to load hubs, links and the given satellites (default: all)."""
    columns = [*CHANGE_COLUMNS, *(hub.key.name for hub in model.hubs)]
    for satellite in model.satellites if satellites is None else satellites:
        for table in model.feeds(satellite):
            columns += [*attribute_columns(table), *_satellite_columns(table)]
    return list(dict.fromkeys(columns))


def _satellite_columns(table: SourceTable) -> list[str]:
    """Return the presence flag and raw hash columns required by the table's satellite options."""
    return [
        *presence_flag_columns(table),
        *(raw_hash_column(sat) for sat in table.satellites if sat.raw_hash),
    ]


def classify_messages(
    messages: DataFrame, model: Model, kept: Sequence[Field] = ()
) -> DataFrame:
    """Parse and decode messages without dropping any, adding these columns to the `parse_messages` output:

    - one key column for each of the model's entities, and the `attribute_columns` of its tables;
    - `bad_fields`: the fields that fail type validation, in code point order, or null if none do;
    - `reason`: why the message produces no satellite row, or null if it produces one;
    - `is_valid`: whether it is a valid change. A change without a parent can still be valid and feed hubs and links.

    The `image` column contains only the `kept` fields, undecoded. They need not be part of the model.
    """
    raw_hash_satellites = [
        satellite for satellite in model.satellites if satellite.raw_hash
    ]
    decoder = ImageDecoder(
        model,
        [
            *kept,
            *(
                field
                for satellite in raw_hash_satellites
                for field in satellite.attributes
            ),
        ],
    )
    parsed_df = parse_messages(
        messages, decoder.image_type, read_image=decoder.decode()
    )
    decoded_df = parsed_df.selectExpr("* EXCEPT (image)", *decoder.unpack("image"))
    for satellite in raw_hash_satellites:
        decoded_df = with_raw_hash(decoded_df, model, satellite)
    no_parent = {
        table: " OR ".join(f"`{key}` IS NULL" for key in table.parent.key_columns)
        for table in model.tables
    }
    return decoded_df.selectExpr(
        "*",
        "has_image AND bad_fields IS NULL AS is_valid",
        f"""CASE WHEN topic NOT IN ({string_literal_list(model.topics)}) THEN 'unknown_topic'
                 WHEN error IS NOT NULL THEN 'broken'
                 WHEN value_bytes IS NULL THEN 'tombstone'
                 WHEN NOT has_payload THEN 'no_payload'
                 WHEN NOT has_image THEN 'no_image'
                 WHEN bad_fields IS NOT NULL THEN 'invalid_field'
                 WHEN {case_by_topic(no_parent)} THEN 'no_parent' END AS reason""",
    )


def get_valid_changes(
    messages: DataFrame, model: Model, kept: Sequence[Field] = ()
) -> DataFrame:
    """Return valid changes with all `classify_messages` columns. Redeliveries are not deduplicated."""
    return classify_messages(
        messages.where(in_topics(model.topics)), model, kept
    ).where("is_valid")


def decode_changes(
    messages: DataFrame, model: Model, satellites: Iterable[Satellite] | None = None
) -> DataFrame:
    """Materialize the `decoded_columns` of valid changes for reuse. Redeliveries are not deduplicated."""
    return materialize_by_topic(
        get_valid_changes(messages, model).select(*decoded_columns(model, satellites))
    )


def materialize_by_topic(changes_df: DataFrame) -> DataFrame:
    """Materialize changes sorted by topic within each partition to enable data skipping on topic filters."""
    return materialize(changes_df.sortWithinPartitions("topic"))


def select_table_rows(
    changes_df: DataFrame, table: SourceTable, *extra_columns: str
) -> DataFrame:
    """Filter decoded changes to one table and select its keys and attributes under their field names."""
    return changes_df.where(f"topic = '{table.topic}'").selectExpr(
        *CHANGE_COLUMNS,
        *(f"`{key}`" for key in table.key_columns),
        *(
            f"{column} AS `{field.name}`"
            for column, field in attribute_columns(table).items()
        ),
        *_satellite_columns(table),
        *extra_columns,
    )


def get_table_changes(messages: DataFrame, table: SourceTable) -> DataFrame:
    """Return one table's valid changes with non-null parent keys. Redeliveries are not deduplicated."""
    return select_table_rows(get_valid_changes(messages, Model((table,))), table).where(
        all_not_null(*table.parent.key_columns)
    )


def get_change_history(
    messages: DataFrame, table: SourceTable, *columns: str
) -> DataFrame:
    """Materialize deduplicated `get_table_changes` rows with arrival order, delete flag, parent keys and `columns`."""
    selected_columns = [
        *ARRIVAL_ORDER,
        "is_deleted",
        *table.parent.key_columns,
        *columns,
    ]
    return materialize(
        get_table_changes(messages, table).select(*selected_columns).distinct()
    )


def route_to_tables(
    messages: DataFrame, model: Model, store: TableStore
) -> dict[str, DataFrame]:
    """Split the CDC log into one typed change table per topic and return the tables keyed by topic."""
    tables = {
        f"{table.source.code}_{table.name}_changes": table for table in model.tables
    }
    with scratch_scope(store.spark), store.transaction() as transaction:
        changes_df = decode_changes(messages, model)
        written_dfs = for_each(
            store.spark,
            tables,
            lambda name: transaction.replace(
                name, select_table_rows(changes_df, tables[name]).distinct()
            ),
        )
    return dict(zip(model.topics, written_dfs, strict=True))


def cdc_route_to_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Write one typed change table per topic and list each change with its business key and non-null attribute count."""
    model = model or shop_model()
    changes_by_topic = route_to_tables(
        read_log(spark, data_dir), model, TableStore(spark, target)
    )

    def summarize_changes(table: SourceTable) -> DataFrame:
        non_null_flags = [
            f"CAST(`{field.name}` IS NOT NULL AS INT)" for field in table.attributes
        ]
        return changes_by_topic[table.topic].selectExpr(
            *CHANGE_COLUMNS,
            f"'{table.name}' AS source_table",
            f"CAST(`{table.key_columns[0]}` AS STRING) AS business_key",
            f"{' + '.join(['0', *non_null_flags])} AS filled_attributes",
        )

    return union_all(map(summarize_changes, model.tables)).select(
        *MESSAGE_ID_COLUMNS,
        "source_table",
        "op",
        col("is_deleted").alias("is_delete"),
        event_time().alias("event_ts"),
        "business_key",
        "filled_attributes",
    )
