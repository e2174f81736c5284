SELECT order_item_id, product_id, product_type, is_food_item, is_drink_item
FROM ${join_items_products}
