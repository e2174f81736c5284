SELECT order_id, count_food_items, count_drink_items, is_food_order, is_drink_order
FROM ${mart_orders}
