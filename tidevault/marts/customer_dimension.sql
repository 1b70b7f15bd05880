SELECT user_id, u.status,
       (SELECT count(*) FROM user_addresses a WHERE a.user_external_id = u.user_external_id) AS address_count,
       (SELECT city FROM user_addresses a WHERE a.user_external_id = u.user_external_id
        ORDER BY coalesce(is_default, false) DESC, address_id DESC LIMIT 1) AS city,
       count(order_id) AS order_count,
       coalesce(sum(total_amount), 0) AS revenue,
       date_trunc('month', min(order_date))::DATE AS cohort_month,
       max(order_date) AS last_order_at,
       (SELECT p.payment_method FROM shop_orders p
        WHERE p.user_external_id = u.user_external_id AND p.payment_method IS NOT NULL
        GROUP BY p.payment_method ORDER BY count(*) DESC, p.payment_method LIMIT 1) AS usual_payment
FROM shop_users u LEFT JOIN shop_orders o ON o.user_external_id = u.user_external_id
GROUP BY user_id, u.status, u.user_external_id
