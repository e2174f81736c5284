-- The order rows with a store and a time.
SELECT store_id AS location_id, customer AS customer_id, ordered_at,
       ordered_at::DATE AS order_date, date_trunc('month', ordered_at)::DATE AS order_month,
       ifnull(subtotal, 0) * 0.01 AS amount
FROM raw_orders
WHERE store_id IS NOT NULL AND ordered_at IS NOT NULL
