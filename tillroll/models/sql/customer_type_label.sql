SELECT customer_id, count_lifetime_orders, customer_type FROM ${mart_customers}
