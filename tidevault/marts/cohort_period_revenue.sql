WITH dated AS (
    SELECT user_external_id, total_amount,
           date_trunc('month', min(order_date) OVER (PARTITION BY user_external_id))::DATE AS cohort_month,
           order_date::DATE AS order_day
    FROM shop_orders
    WHERE user_external_id IS NOT NULL AND order_date IS NOT NULL
), placed AS (
    SELECT *, date_diff('month', cohort_month, order_day) AS period_num FROM dated
), grid AS (
    SELECT cohort_month, count(DISTINCT user_external_id) AS cohort_size, unnest(range(6)) AS period_num
    FROM placed
    GROUP BY cohort_month
), periods AS (
    SELECT cohort_month, period_num, cohort_size,
           count(DISTINCT user_external_id) AS active_users, sum(total_amount) AS period_revenue
    FROM grid LEFT JOIN placed USING (cohort_month, period_num)
    GROUP BY ALL
)
SELECT cohort_month, period_num::INT AS period_num, cohort_size, active_users,
       ((20000 * active_users + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS retention_pct,
       period_revenue,
       sum(coalesce(period_revenue, 0)) OVER (PARTITION BY cohort_month ORDER BY period_num) AS cumulative_revenue
FROM periods
