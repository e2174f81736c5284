SELECT 'order_item_id' AS column_name, * FROM ${stg_order_items} WHERE order_item_id IS NULL
UNION ALL SELECT 'order_id', * FROM ${stg_order_items} WHERE order_id IS NULL
