WITH lines AS (
    SELECT order_external_id, product_sku, count(*) OVER (PARTITION BY product_sku) AS orders
    FROM (SELECT DISTINCT order_external_id, product_sku FROM order_items)
    WHERE order_external_id IS NOT NULL AND product_sku IS NOT NULL
)
SELECT a.product_sku AS sku_a, b.product_sku AS sku_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_external_id) FROM lines) / (a.orders * b.orders) AS lift
FROM lines a JOIN lines b ON a.order_external_id = b.order_external_id AND a.product_sku < b.product_sku
GROUP BY sku_a, sku_b, a.orders, b.orders
HAVING count(*) >= 2
