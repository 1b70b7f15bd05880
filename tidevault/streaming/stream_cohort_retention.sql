WITH dated AS (
    SELECT user_external_id, total_amount,
           date_trunc('month', min(order_date) OVER (PARTITION BY user_external_id))::DATE AS cohort_month,
           order_date::DATE AS order_day
    FROM shop_orders
    WHERE user_external_id IS NOT NULL AND order_date IS NOT NULL
), placed AS (
    SELECT *, date_diff('month', cohort_month, order_day) AS period_num FROM dated
)
SELECT cohort_month, period_num::INT AS period_num, count(DISTINCT user_external_id) AS active_users,
       count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue
FROM placed
WHERE period_num < 6
GROUP BY ALL
