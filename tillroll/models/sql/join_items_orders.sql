SELECT i.*, o.ordered_at::DATE AS order_date
FROM ${stg_order_items} i LEFT JOIN raw_orders o ON o.id = i.order_id
