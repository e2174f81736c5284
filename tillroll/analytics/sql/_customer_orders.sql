-- The order rows with a customer and a time.
SELECT id AS order_id, customer AS customer_id, ordered_at, ordered_at::DATE AS order_date,
       date_trunc('month', ordered_at)::DATE AS order_month, ifnull(order_total, 0) * 0.01 AS amount
FROM raw_orders
WHERE customer IS NOT NULL AND ordered_at IS NOT NULL
