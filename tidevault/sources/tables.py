"""Schemas and batch readers for the input tables: the archived CDC log and the source database extracts.

Each table is stored in the data folder as `<name>.parquet`, either a single file or a folder of files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

LOG_TABLE = "cdc_messages"
# Default log start and extraction timestamps; jobs can override them.
LOG_START = datetime(2025, 5, 1)
EXTRACTED_AT = datetime(2025, 7, 1)

_AUDIT_DDL = "created_at timestamp_ntz, updated_at timestamp_ntz, created_by string, updated_by string"
_VALIDITY_DDL = f"effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean, {_AUDIT_DDL}"
_ADDRESS_DDL = "country string, region string, city string, street_address string, postal_code string"
_USERS_DDL = f"""
    user_external_id string, user_id bigint, email string, first_name string, last_name string, phone string,
    date_of_birth date, registration_date timestamp_ntz, status string, {_VALIDITY_DDL}"""

SCHEMAS = {
    LOG_TABLE: """
        topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp_ntz,
        key_bytes binary, value_bytes binary""",
    "shop_users": _USERS_DDL,
    "shop_users_prev": _USERS_DDL,
    "user_addresses": f"""
        address_external_id string, address_id bigint, user_external_id string, address_type string,
        {_ADDRESS_DDL}, apartment string, is_default boolean, {_VALIDITY_DDL}""",
    "products": f"""
        product_sku string, product_id bigint, product_name string, category string, brand string,
        price decimal(12,2), currency string, weight_grams int, dimensions_length_cm decimal(12,2),
        dimensions_width_cm decimal(12,2), dimensions_height_cm decimal(12,2), is_active boolean, {_VALIDITY_DDL}""",
    "shop_orders": f"""
        order_external_id string, order_id bigint, user_external_id string, order_number string,
        order_date timestamp_ntz, status string, subtotal decimal(12,2), tax_amount decimal(12,2),
        shipping_cost decimal(12,2), discount_amount decimal(12,2), total_amount decimal(12,2), currency string,
        delivery_address_external_id string, delivery_type string, expected_delivery_date date,
        actual_delivery_date date, payment_method string, payment_status string, {_VALIDITY_DDL}""",
    "order_items": f"""
        order_item_id bigint, order_external_id string, product_sku string, quantity int,
        unit_price decimal(12,2), total_price decimal(12,2), product_name_snapshot string,
        product_category_snapshot string, product_brand_snapshot string, {_AUDIT_DDL}""",
    "order_status_history": """
        history_id bigint, order_external_id string, old_status string, new_status string, change_reason string,
        changed_at timestamp_ntz, changed_by string, session_id string, ip_address string, notes string""",
    "shipments": f"""
        shipment_external_id string, shipment_id bigint, order_external_id string, tracking_number string,
        status string, weight_grams int, volume_cubic_cm int, package_count int, origin_warehouse_code string,
        destination_type string, destination_pickup_point_code string, destination_address_external_id string,
        created_date timestamp_ntz, dispatched_date timestamp_ntz, estimated_delivery_date timestamp_ntz,
        actual_delivery_date timestamp_ntz, delivery_notes string, recipient_name string,
        delivery_signature string, {_VALIDITY_DDL}""",
    "shipment_movements": """
        movement_id bigint, shipment_external_id string, movement_type string, location_type string,
        location_code string, movement_datetime timestamp_ntz, operator_name string, notes string,
        latitude decimal(11,8), longitude decimal(11,8), created_at timestamp_ntz, created_by string""",
    "warehouses": f"""
        warehouse_code string, warehouse_id bigint, warehouse_name string, warehouse_type string, {_ADDRESS_DDL},
        is_active boolean, max_capacity_cubic_meters decimal(12,2), operating_hours string, contact_phone string,
        manager_name string, {_VALIDITY_DDL}""",
    "pickup_points": f"""
        pickup_point_code string, pickup_point_id bigint, pickup_point_name string, pickup_point_type string,
        {_ADDRESS_DDL}, is_active boolean, max_capacity_packages int, operating_hours string, contact_phone string,
        partner_name string, {_VALIDITY_DDL}""",
}

# The serial ID column of each extract; it is non-null and unique.
SERIAL_IDS = {
    "shop_users": "user_id",
    "shop_users_prev": "user_id",
    "user_addresses": "address_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "order_status_history": "history_id",
    "shipments": "shipment_id",
    "shipment_movements": "movement_id",
    "warehouses": "warehouse_id",
    "pickup_points": "pickup_point_id",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CDC log, including redelivered messages."""
    return read_table(spark, data_dir, LOG_TABLE)
