WITH lines AS (
    SELECT date_trunc('month', order_date)::DATE AS month,
           coalesce(product_category_snapshot, products.category, 'unknown') AS category,
           CASE WHEN product_brand_snapshot != '' THEN product_brand_snapshot
                WHEN brand != '' THEN brand
                ELSE 'Unknown Supplier' END AS supplier_name,
           order_external_id, quantity, total_price
    FROM order_items JOIN shop_orders USING (order_external_id) LEFT JOIN products USING (product_sku)
    WHERE product_sku IS NOT NULL AND order_date IS NOT NULL
)
SELECT (3 - grouping(month) - grouping(category) - grouping(supplier_name))::INT AS level,
       month, category, supplier_name,
       count(DISTINCT order_external_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS purchase_qty,
       coalesce(sum(total_price), 0) AS purchase_amount
FROM lines
GROUP BY ROLLUP (month, category, supplier_name)
HAVING count(*) > 0
