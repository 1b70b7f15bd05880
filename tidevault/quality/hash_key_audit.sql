WITH keys (hub_name, key) AS (
    SELECT 'hub_user', user_external_id FROM shop_orders
    UNION ALL SELECT 'hub_order', order_external_id FROM order_items
    UNION ALL SELECT 'hub_product', product_sku FROM order_items
), hashed AS (
    SELECT hub_name, key, ('0x' || left(md5(key), 16))::UBIGINT AS hash,
           count(*) OVER (PARTITION BY hub_name, key) AS key_rows
    FROM keys
    WHERE key IS NOT NULL
)
SELECT hub_name, (hash % 64)::INT AS bucket, count(*) AS source_rows, count(DISTINCT key) AS business_keys,
       count(DISTINCT key) - count(DISTINCT hash) AS collisions, max(key_rows) AS largest_key_rows
FROM hashed
GROUP BY ALL
