WITH sent AS (
    SELECT origin_warehouse_code AS warehouse_code, dispatched_date::DATE AS day, package_count,
           actual_delivery_date::DATE > estimated_delivery_date::DATE
               OR (actual_delivery_date IS NULL AND estimated_delivery_date::DATE < dispatched_date::DATE
                   AND status IN ('failed_delivery', 'cancelled')) AS is_delayed
    FROM shipments
    WHERE origin_warehouse_code IS NOT NULL AND dispatched_date IS NOT NULL
), calendar AS (
    SELECT warehouse_code, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS shipment_date
    FROM sent
    GROUP BY warehouse_code
)
SELECT calendar.warehouse_code, shipment_date,
       count(*) FILTER (day = shipment_date) AS shipments,
       count(day) AS shipments_7d,
       coalesce(sum(package_count), 0)::BIGINT AS packages_7d,
       count(*) FILTER (is_delayed) AS delayed_7d,
       delayed_7d / nullif(shipments_7d, 0) AS delay_rate_7d
FROM calendar
LEFT JOIN sent ON sent.warehouse_code = calendar.warehouse_code AND day BETWEEN shipment_date - 6 AND shipment_date
GROUP BY calendar.warehouse_code, shipment_date
