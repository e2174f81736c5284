SELECT id AS order_id, ordered_at, ordered_at::DATE AS order_date FROM raw_orders
