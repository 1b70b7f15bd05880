-- The counts of each column are its rows, its non-null values and its non-empty values.
WITH profiles AS (
    SELECT 'shop_orders' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM shop_orders)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM order_items)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM products)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shipments' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM shipments)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'warehouses' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, ''))] AS '\0' FROM warehouses)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_rows,
       counts[2] - counts[3] AS empty_rows,
       column_name IN ('order_external_id', 'user_external_id', 'shipment_external_id', 'product_sku',
                       'warehouse_code', 'origin_warehouse_code', 'order_date', 'quantity', 'total_price') AS required,
       NOT (required AND null_rows > 0) AS passed
FROM profiles
