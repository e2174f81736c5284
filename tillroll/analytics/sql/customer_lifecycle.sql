WITH customers AS (
    SELECT list(DISTINCT order_month) AS active FROM ${_customer_orders} GROUP BY customer_id
), calendar AS (
    SELECT unnest(generate_series(min(list_min(active)), max(list_max(active)), INTERVAL 1 MONTH))
               ::DATE AS order_month
    FROM customers
), states AS (
    SELECT order_month, order_month = list_min(active) AS is_first,
           list_contains(active, order_month) AS is_active,
           list_contains(active, (order_month - INTERVAL 1 MONTH)::DATE) AS was_active
    FROM calendar JOIN customers ON list_min(active) <= order_month
)
SELECT order_month, count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS reactivated_customers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM states
GROUP BY ALL
