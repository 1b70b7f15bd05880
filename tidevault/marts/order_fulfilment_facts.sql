SELECT order_id, order_date, paid_at, cancelled_at, coalesce(parcels, 0) AS shipment_count,
       first_dispatched_at, delivered_at,
       (epoch_us(first_dispatched_at) - epoch_us(order_date)) / 6e7 AS minutes_to_dispatch,
       (epoch_us(delivered_at) - epoch_us(order_date)) / 6e7 AS minutes_to_delivery
FROM shop_orders
LEFT JOIN (
    SELECT order_external_id,
           min(changed_at) FILTER (new_status = 'paid') AS paid_at,
           min(changed_at) FILTER (new_status = 'cancelled') AS cancelled_at
    FROM order_status_history
    GROUP BY order_external_id
) USING (order_external_id)
LEFT JOIN (
    SELECT order_external_id, count(*) AS parcels, min(dispatched_date) AS first_dispatched_at,
           if(count(actual_delivery_date) = count(*), max(actual_delivery_date), NULL) AS delivered_at
    FROM shipments
    GROUP BY order_external_id
) USING (order_external_id)
