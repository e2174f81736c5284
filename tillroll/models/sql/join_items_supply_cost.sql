SELECT i.*, supply_cost
FROM ${stg_order_items} i LEFT JOIN ${product_supply_cost} s ON s.product_id = i.product_id
