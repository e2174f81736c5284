WITH o AS (
    SELECT id, ifnull(sum(subtotal * 0.01), 0) AS amount, min(ordered_at) AS first_time
    FROM raw_orders WHERE id IS NOT NULL GROUP BY id
), i AS (
    SELECT order_id, ifnull(sum(price * 0.01), 0) AS amount
    FROM raw_items LEFT JOIN raw_products USING (sku) WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT date_trunc('month', first_time)::DATE AS order_month,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN i.order_id IS NULL THEN 'no_items'
            WHEN o.amount = i.amount THEN 'matched' ELSE 'differs' END AS status,
       count(*) AS order_count, ifnull(sum(o.amount), 0)::DECIMAL(26, 2) AS booked,
       ifnull(sum(i.amount), 0)::DECIMAL(26, 2) AS listed
FROM o FULL JOIN i ON o.id = i.order_id
GROUP BY ALL
