SELECT o.ordered_at::DATE AS order_date, i.sku AS product_id, p.name AS product_name,
       sum(p.price * 0.01)::DECIMAL(26, 2) AS daily_revenue, count(i.id) AS items_sold
FROM raw_items i
LEFT JOIN raw_orders o ON o.id = i.order_id
LEFT JOIN raw_products p ON p.sku = i.sku
GROUP BY ALL
