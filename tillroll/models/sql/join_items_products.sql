SELECT i.*, product_name, product_price, is_food_item, is_drink_item, product_type
FROM ${stg_order_items} i LEFT JOIN ${stg_products} p ON p.product_id = i.product_id
