WITH steps AS (
    SELECT *
    FROM order_status_history
    WHERE order_external_id IS NOT NULL AND new_status IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY new_status IS DISTINCT FROM
        lag(new_status) OVER (PARTITION BY order_external_id ORDER BY changed_at, history_id)
), moves AS (
    SELECT date_trunc('month', changed_at)::DATE AS month,
           lag(new_status) OVER history AS from_status,
           new_status AS to_status,
           (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER history)) / 1e6 AS seconds
    FROM steps
    WINDOW history AS (PARTITION BY order_external_id ORDER BY changed_at, history_id)
)
SELECT month, from_status, to_status, count(*) AS moves, avg(seconds) AS avg_seconds,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY month, from_status, to_status
