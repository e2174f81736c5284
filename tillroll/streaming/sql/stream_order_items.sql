SELECT i.id AS order_item_id, i.order_id, i.sku AS product_id, o.store_id AS location_id,
       o.ordered_at, (p.price * 0.01)::DECIMAL(16, 2) AS product_price
FROM raw_items i JOIN raw_orders o ON o.id = i.order_id LEFT JOIN raw_products p ON p.sku = i.sku
