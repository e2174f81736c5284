SELECT * FROM ${mart_order_items}
