WITH gaps AS (
    SELECT order_id, order_external_id, count(order_item_id) AS line_count,
           coalesce(sum(total_price), 0) AS line_total,
           coalesce(any_value(subtotal), 0) - line_total AS subtotal_gap,
           any_value(coalesce(total_amount, 0) - coalesce(subtotal, 0) - coalesce(tax_amount, 0)
                     - coalesce(shipping_cost, 0) + coalesce(discount_amount, 0))::DECIMAL(38, 2) AS total_gap
    FROM shop_orders LEFT JOIN order_items USING (order_external_id)
    GROUP BY order_id, order_external_id
)
SELECT * FROM gaps WHERE line_count = 0 OR subtotal_gap != 0 OR total_gap != 0
