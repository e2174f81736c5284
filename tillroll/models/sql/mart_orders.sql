SELECT o.*, u.* EXCLUDE (order_id),
       count_food_items > 0 AS is_food_order, count_drink_items > 0 AS is_drink_order,
       row_number() OVER (
           PARTITION BY customer_id
           ORDER BY order_date DESC NULLS LAST, o.order_id NULLS FIRST, location_id NULLS FIRST,
                    subtotal NULLS FIRST, tax_paid NULLS FIRST, order_total NULLS FIRST
       ) AS customer_order_number
FROM ${stg_orders} o
LEFT JOIN (
    SELECT order_id, order_cost, order_items_subtotal,
           count_food_items, count_drink_items, count_order_items
    FROM ${order_item_totals} JOIN ${order_category_counts} USING (order_id)
) u ON u.order_id = o.order_id
