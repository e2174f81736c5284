SELECT * EXCLUDE (customer_order_number) FROM ${mart_orders}
