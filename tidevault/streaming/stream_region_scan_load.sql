WITH placed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, movement_datetime) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           coalesce(w.region, p.region, 'unknown') AS region,
           movement_type
    FROM shipment_movements
    LEFT JOIN warehouses w ON warehouse_code = if(location_type = 'warehouse', location_code, NULL)
    LEFT JOIN pickup_points p ON pickup_point_code = if(location_type = 'pickup_point', location_code, NULL)
    WHERE movement_datetime IS NOT NULL
)
SELECT window_start, region, count(*) AS scans, count(*) FILTER (movement_type = 'delivered') AS delivered
FROM placed
GROUP BY ALL
