WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS month,
           coalesce(product_category_snapshot, products.category, 'unknown') AS category,
           product_sku,
           coalesce(sum(quantity), 0)::BIGINT AS purchase_qty,
           coalesce(sum(total_price), 0) AS purchase_amount
    FROM order_items JOIN shop_orders USING (order_external_id) LEFT JOIN products USING (product_sku)
    WHERE product_sku IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT month, category,
       row_number() OVER (PARTITION BY month, category ORDER BY purchase_amount DESC, product_sku)::INT AS position,
       product_sku, purchase_qty, purchase_amount,
       purchase_amount::DOUBLE / nullif(sum(purchase_amount) OVER (PARTITION BY month, category), 0) AS share
FROM sold
QUALIFY position <= 5
