WITH steps AS (
    SELECT *, lag(new_status, 1, 'new') OVER history AS reached, lead(history_id) OVER history IS NULL AS is_last
    FROM order_status_history
    WHERE order_external_id IS NOT NULL AND changed_at IS NOT NULL
    WINDOW history AS (PARTITION BY order_external_id ORDER BY changed_at, history_id)
)
SELECT history_id, 'broken_chain' AS problem, order_external_id, reached AS expected, old_status AS found
FROM steps
WHERE old_status IS DISTINCT FROM reached
UNION ALL
SELECT history_id, 'stale_end', order_external_id, status, new_status
FROM steps JOIN shop_orders USING (order_external_id)
WHERE is_last AND new_status IS DISTINCT FROM status
