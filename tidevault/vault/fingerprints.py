"""Row hashes that are bit-for-bit compatible with those of a vault in a SQL database.

Use them to reconcile migrated tables with the legacy ones, and to continue loading from the hashes stored there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tidevault.cdc.changes import get_valid_changes
from tidevault.cdc.messages import MESSAGE_ID_COLUMNS
from tidevault.cdc.raw_hashes import raw_hash_column, with_raw_hash
from tidevault.functions.hashing import (
    concat_with_pipes,
    list_hash,
    register_hash_functions,
    typed_hash,
)
from tidevault.model import Model, Satellite, shop_model
from tidevault.operators.rows import all_not_null
from tidevault.sources.tables import read_log, read_table


def attribute_list_hash(satellite: Satellite) -> Column:
    """Return the generic list hash of a satellite's attributes, cast to strings."""
    return list_hash(
        array(*(col(name).cast("string") for name in satellite.attribute_names))
    )


def attribute_typed_hash(satellite: Satellite) -> list[Column]:
    """Return a satellite's `typed_hash` and a `collapsed` flag for rows where a null attribute makes it unusable."""
    columns = [col(name) for name in satellite.attribute_names]
    return [
        typed_hash(columns).alias("typed_hash"),
        concat_with_pipes(columns).isNull().alias("collapsed"),
    ]


def register_typed_hashes(spark: SparkSession, model: Model) -> None:
    """Register each satellite's typed hash as the SQL function `<satellite>_hash(attributes)`. Requires `hash_key`."""
    for satellite in model.satellites:
        parameters = ", ".join(
            f"`{field.name}` {field.type.sql_type}" for field in satellite.attributes
        )
        concat_args = ", '|', ".join(
            f"CAST(`{name}` AS STRING)" for name in satellite.attribute_names
        )
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {satellite.name}_hash({parameters}) RETURNS BIGINT
            RETURN hash_key(coalesce(concat({concat_args}), ''))""")


def hash_diff_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's hash diff with the generic list hash, and register the SQL hash functions."""
    register_hash_functions(spark)
    hash_diff = attribute_list_hash(shop_model().target("sat_address_details"))
    return read_table(spark, data_dir, "user_addresses").select(
        "address_id", hash_diff.alias("hash_diff")
    )


def sat_typed_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each order line with its satellite's typed hash."""
    hash_columns = attribute_typed_hash(shop_model().target("sat_order_item_details"))
    return read_table(spark, data_dir, "order_items").select(
        "order_item_id", *hash_columns
    )


def sat_loader_hash_diff(
    spark: SparkSession, data_dir: str, table: str = "users"
) -> DataFrame:
    """Hash each change's raw values as a row-by-row loader does, so a migration creates no spurious versions."""
    model = shop_model().only(table)
    satellite = model.satellites[0]
    key_columns = satellite.parent.key_columns
    changes = get_valid_changes(
        read_log(spark, data_dir), model, kept=satellite.attributes
    ).where(all_not_null(*key_columns))
    hashed = with_raw_hash(changes, model, satellite).withColumnRenamed(
        raw_hash_column(satellite), "hash_diff"
    )
    return hashed.select(*MESSAGE_ID_COLUMNS, *key_columns, "hash_diff").distinct()
