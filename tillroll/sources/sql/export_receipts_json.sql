SELECT o.id AS order_id, ordered_at, (order_total * 0.01)::DECIMAL(16, 2) AS order_total,
       ifnull(lines, []) AS lines
FROM raw_orders o
LEFT JOIN (
    SELECT order_id, list({'product_id': sku, 'units': units} ORDER BY sku NULLS LAST) AS lines
    FROM (SELECT order_id, sku, count(*) AS units FROM raw_items GROUP BY ALL)
    GROUP BY ALL
) i ON i.order_id = o.id
