WITH dated AS (
    SELECT user_external_id, total_amount,
           date_trunc('month', min(order_date) OVER (PARTITION BY user_external_id))::DATE AS cohort_month,
           order_date::DATE AS order_day
    FROM shop_orders
    WHERE user_external_id IS NOT NULL AND order_date IS NOT NULL
), placed AS (
    SELECT *, date_diff('month', cohort_month, order_day) AS period_num FROM dated
), cohorts AS (
    SELECT cohort_month,
           count(DISTINCT user_external_id) AS size,
           count(DISTINCT user_external_id) FILTER (period_num = 0) AS active_0,
           count(DISTINCT user_external_id) FILTER (period_num = 1) AS active_1,
           count(DISTINCT user_external_id) FILTER (period_num = 2) AS active_2,
           count(DISTINCT user_external_id) FILTER (period_num = 3) AS active_3,
           count(DISTINCT user_external_id) FILTER (period_num = 4) AS active_4,
           count(DISTINCT user_external_id) FILTER (period_num = 5) AS active_5,
           sum(total_amount) AS revenue
    FROM placed
    WHERE period_num < 6
    GROUP BY cohort_month
)
-- Ratios are rounded in whole hundredths, because dividing decimals gives floating-point numbers.
SELECT cohort_month,
       size AS cohort_size,
       ((20000 * active_0 + size) // (2 * size) * 0.01)::DECIMAL(5, 2) AS period_0_pct,
       ((20000 * active_1 + size) // (2 * size) * 0.01)::DECIMAL(5, 2) AS period_1_pct,
       ((20000 * active_2 + size) // (2 * size) * 0.01)::DECIMAL(5, 2) AS period_2_pct,
       ((20000 * active_3 + size) // (2 * size) * 0.01)::DECIMAL(5, 2) AS period_3_pct,
       ((20000 * active_4 + size) // (2 * size) * 0.01)::DECIMAL(5, 2) AS period_4_pct,
       ((20000 * active_5 + size) // (2 * size) * 0.01)::DECIMAL(5, 2) AS period_5_pct,
       revenue AS total_cohort_revenue,
       (sign(revenue) * ((200 * abs(revenue) + size)::HUGEINT // (2 * size))::BIGINT * 0.01)::DECIMAL(38, 2)
           AS avg_revenue_per_customer
FROM cohorts
ORDER BY cohort_month
