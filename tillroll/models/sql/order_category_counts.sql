SELECT order_id, count(*) FILTER (is_food_item) AS count_food_items,
       count(*) FILTER (is_drink_item) AS count_drink_items
FROM ${mart_order_items}
GROUP BY ALL
