SELECT order_id, customer_id, ordered_at, rank() OVER in_time AS order_number,
       (order_date - max(order_date) OVER (
           in_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
       ))::INTEGER AS days_since_previous,
       (sum(amount) OVER in_time)::DECIMAL(26, 2) AS running_spend
FROM ${_customer_orders}
WINDOW in_time AS (PARTITION BY customer_id ORDER BY ordered_at)
