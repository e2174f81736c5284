SELECT sku AS product_id, COLUMNS('^(name|type|description)$') AS "product_\1",
       (price * 0.01)::DECIMAL(16, 2) AS product_price,
       type IS NOT DISTINCT FROM 'sandwich' AS is_food_item,
       type IS NOT DISTINCT FROM 'beverage' AS is_drink_item
FROM raw_products
