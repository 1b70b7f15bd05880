WITH keyed (rule, key_1, key_2, id) AS (
    SELECT 'order_line', order_external_id, product_sku, order_item_id FROM order_items WHERE product_sku IS NOT NULL
    UNION ALL SELECT 'order_status', order_external_id, new_status, history_id
              FROM order_status_history WHERE new_status IS NOT NULL
    UNION ALL SELECT 'order_number', order_number, NULL, order_id FROM shop_orders
    UNION ALL SELECT 'tracking_number', tracking_number, NULL, shipment_id FROM shipments
    UNION ALL SELECT 'email', email, NULL, user_id FROM shop_users
    UNION ALL SELECT 'default_address', user_external_id, NULL, address_id FROM user_addresses WHERE is_default
)
SELECT rule, key_1, key_2, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM keyed
WHERE key_1 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
