SELECT order_id, sum(supply_cost)::DECIMAL(26, 2) AS order_cost,
       sum(product_price)::DECIMAL(26, 2) AS order_items_subtotal,
       count(order_item_id) AS count_order_items
FROM ${mart_order_items}
GROUP BY ALL
