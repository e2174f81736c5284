SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
       COLUMNS('^(subtotal|tax_paid|order_total)$') AS "\1_cents",
       (COLUMNS('^(subtotal|tax_paid|order_total)$') * 0.01)::DECIMAL(16, 2) AS "\1",
       ordered_at::DATE AS order_date
FROM raw_orders
