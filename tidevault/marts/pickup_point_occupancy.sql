WITH visits AS (
    SELECT *,
           min(movement_datetime) FILTER (movement_type = 'arrived')
               OVER (PARTITION BY shipment_external_id, location_code) AS started
    FROM shipment_movements
    WHERE location_type = 'pickup_point' AND shipment_external_id IS NOT NULL AND location_code IS NOT NULL
), stays AS (
    SELECT shipment_external_id, location_code AS pickup_point_code, started, coalesce(package_count, 1) AS packages,
           min(movement_datetime) FILTER (movement_type IN ('delivered', 'returned') AND movement_datetime >= started)
               AS ended
    FROM visits LEFT JOIN shipments USING (shipment_external_id)
    WHERE started IS NOT NULL
    GROUP BY ALL
), stock AS (
    SELECT pickup_point_code, started,
           (SELECT coalesce(sum(other.packages), 0) FROM stays other
            WHERE other.pickup_point_code = stays.pickup_point_code AND other.started <= stays.started
              AND (other.ended IS NULL OR other.ended > stays.started)) AS held
    FROM stays
)
SELECT pickup_point_code, started::DATE AS arrival_date, count(*) AS arrivals, max(held)::BIGINT AS peak_packages,
       max_capacity_packages AS capacity, coalesce(max(held) > max_capacity_packages, false) AS over_capacity
FROM stock LEFT JOIN pickup_points USING (pickup_point_code)
GROUP BY pickup_point_code, arrival_date, max_capacity_packages
