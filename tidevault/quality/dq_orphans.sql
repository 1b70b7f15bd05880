WITH referenced (child_table, child_column, missing_key, id, entity) AS (
    SELECT 'user_addresses', 'user_external_id', user_external_id, address_id, 'user' FROM user_addresses
    UNION ALL SELECT 'shop_orders', 'user_external_id', user_external_id, order_id, 'user' FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'delivery_address_external_id', delivery_address_external_id, order_id, 'address'
              FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_external_id', order_external_id, order_item_id, 'order' FROM order_items
    UNION ALL SELECT 'order_items', 'product_sku', product_sku, order_item_id, 'product' FROM order_items
    UNION ALL SELECT 'order_status_history', 'order_external_id', order_external_id, history_id, 'order'
              FROM order_status_history
    UNION ALL SELECT 'shipments', 'order_external_id', order_external_id, shipment_id, 'order' FROM shipments
    UNION ALL SELECT 'shipments', 'origin_warehouse_code', origin_warehouse_code, shipment_id, 'warehouse'
              FROM shipments
    UNION ALL SELECT 'shipments', 'destination_address_external_id', destination_address_external_id, shipment_id,
                     'address' FROM shipments
    UNION ALL SELECT 'shipments', 'destination_pickup_point_code', destination_pickup_point_code, shipment_id,
                     'pickup_point' FROM shipments
    UNION ALL SELECT 'shipment_movements', 'shipment_external_id', shipment_external_id, movement_id, 'shipment'
              FROM shipment_movements
), known (entity, missing_key) AS (
    SELECT 'user', user_external_id FROM shop_users
    UNION ALL SELECT 'address', address_external_id FROM user_addresses
    UNION ALL SELECT 'order', order_external_id FROM shop_orders
    UNION ALL SELECT 'product', product_sku FROM products
    UNION ALL SELECT 'shipment', shipment_external_id FROM shipments
    UNION ALL SELECT 'warehouse', warehouse_code FROM warehouses
    UNION ALL SELECT 'pickup_point', pickup_point_code FROM pickup_points
)
SELECT child_table, child_column, missing_key, count(*) AS child_rows, min(id) AS first_child_id
FROM referenced ANTI JOIN known USING (entity, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
