SELECT i.id AS order_item_id, i.order_id, i.sku AS product_id, o.ordered_at::DATE AS order_date,
       p.product_name, p.product_price, p.is_food_item, p.is_drink_item, p.product_type,
       (SELECT sum(s.cost * 0.01) FROM raw_supplies s WHERE s.sku = i.sku)::DECIMAL(26, 2)
           AS supply_cost
FROM raw_items i
LEFT JOIN raw_orders o ON o.id = i.order_id
LEFT JOIN ${stg_products} p ON p.product_id = i.sku
