-- Every unit sold with its order and product, or nulls for those it lacks.
SELECT i.order_id, i.sku AS product_id, o.customer AS customer_id, o.store_id AS location_id,
       o.ordered_at::DATE AS order_date, date_trunc('month', o.ordered_at)::DATE AS order_month,
       p.type AS product_type, p.price * 0.01 AS price
FROM raw_items i
LEFT JOIN raw_orders o ON o.id = i.order_id
LEFT JOIN raw_products p ON p.sku = i.sku
