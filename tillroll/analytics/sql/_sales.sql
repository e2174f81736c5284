-- Every unit with a sku, once for each row of its order.
SELECT i.sku AS product_id, o.customer AS customer_id, o.store_id AS location_id, o.ordered_at,
       o.ordered_at::DATE AS order_date
FROM raw_items i JOIN raw_orders o ON o.id = i.order_id
WHERE i.sku IS NOT NULL
