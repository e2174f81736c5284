-- The distinct products of every order id.
SELECT DISTINCT order_id, sku FROM raw_items WHERE order_id IS NOT NULL AND sku IS NOT NULL
