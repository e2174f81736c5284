SELECT DISTINCT * FROM ${stg_order_items} WHERE order_item_id IS NOT NULL
UNION ALL SELECT * FROM ${stg_order_items} WHERE order_item_id IS NULL
