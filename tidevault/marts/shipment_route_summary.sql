WITH scans AS (
    SELECT *, if(latitude + longitude IS NULL, NULL, {'lat': radians(latitude), 'lon': radians(longitude)}) AS here
    FROM shipment_movements
    WHERE shipment_external_id IS NOT NULL AND movement_datetime IS NOT NULL
), steps AS (
    SELECT *,
           lag(movement_datetime) OVER journey AS last_time,
           lag(location_code IGNORE NULLS) OVER journey AS last_code,
           lag(here IGNORE NULLS) OVER journey AS there
    FROM scans
    WINDOW journey AS (PARTITION BY shipment_external_id ORDER BY movement_datetime, movement_id)
), arcs AS (
    SELECT *,
           pow(sin((here.lat - there.lat) / 2), 2)
               + cos(here.lat) * cos(there.lat) * pow(sin((here.lon - there.lon) / 2), 2) AS haversine
    FROM steps
)
SELECT shipment_external_id, count(*) AS scans,
       coalesce(list(location_code ORDER BY movement_datetime, movement_id)
                    FILTER (location_code IS NOT NULL AND location_code IS DISTINCT FROM last_code), []) AS route,
       min(movement_datetime) AS first_scan, max(movement_datetime) AS last_scan,
       coalesce(max(epoch_us(movement_datetime) - epoch_us(last_time)), 0) / 1e6 AS longest_gap_seconds,
       sum(2 * 6371 * asin(sqrt(least(greatest(coalesce(haversine, 0), 0), 1)))) AS distance_km
FROM arcs
GROUP BY shipment_external_id
