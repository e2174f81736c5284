SELECT order_id, customer_id, order_date, customer_order_number FROM ${mart_orders}
