WITH kept AS (
    SELECT *
    FROM shipment_movements
    WHERE shipment_external_id IS NOT NULL AND movement_datetime IS NOT NULL
    QUALIFY movement_id = max(movement_id) OVER (PARTITION BY shipment_external_id, movement_datetime)
)
SELECT shipment_external_id, movement_datetime AS stalled_since, location_code,
       lead(movement_datetime) OVER (PARTITION BY shipment_external_id ORDER BY movement_datetime) AS resumed_at
FROM kept
QUALIFY coalesce(resumed_at, TIMESTAMP '2025-07-01') > stalled_since + INTERVAL 48 HOURS
    AND (resumed_at IS NOT NULL OR coalesce(movement_type, '') NOT IN ('delivered', 'returned'))
